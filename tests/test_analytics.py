from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import pairwise

import pytest

from kithbook.analytics import (
    attribution,
    customers,
    history,
    leads,
    lifecycle,
    revenue,
    sql,
    stages,
    totals,
)
from kithbook.schema import LEADS, OPEN_STAGES, STAGE_MOVES, STAGES
from kithbook.sources.tables import read_table
from tests.support import collect_row_counts, file_contents, collect_rows, write_rows

STATED_IN_SQL = {
    lifecycle.lifecycle_funnel: sql.LIFECYCLE_FUNNEL,
    lifecycle.company_rollup: sql.COMPANY_ROLLUP,
    lifecycle.won_lead_reconciliation: sql.WON_LEAD_RECONCILIATION,
    leads.lead_source_conversion: sql.LEAD_SOURCE_CONVERSION,
    leads.leads_silent_since_creation: sql.LEADS_SILENT_SINCE_CREATION,
    leads.lead_first_response: sql.LEAD_FIRST_RESPONSE,
    leads.lead_closing_curve: sql.LEAD_CLOSING_CURVE,
    stages.stage_transitions: sql.STAGE_TRANSITIONS,
    history.contact_timeline: sql.CONTACT_TIMELINE,
    history.interaction_sessions: sql.INTERACTION_SESSIONS,
    history.contact_change_history: sql.CONTACT_CHANGE_HISTORY,
    revenue.monthly_revenue: sql.MONTHLY_REVENUE,
    revenue.pending_order_aging: sql.PENDING_ORDER_AGING,
    revenue.customer_statement: sql.CUSTOMER_STATEMENT,
    revenue.revenue_bridge: sql.REVENUE_BRIDGE,
    attribution.order_last_touch: sql.ORDER_LAST_TOUCH,
    attribution.order_channel_credit: sql.ORDER_CHANNEL_CREDIT,
    customers.revenue_concentration: sql.REVENUE_CONCENTRATION,
    customers.customer_cohort_retention: sql.CUSTOMER_COHORT_RETENTION,
    customers.customer_rfm_scores: sql.CUSTOMER_RFM_SCORES,
    totals.refresh_customer_totals: sql.REBUILT_CUSTOMER_TOTALS,
}


@pytest.mark.parametrize("query", STATED_IN_SQL)
def test_matches_sql(comparisons, query):
    comparisons[query].result()


def test_session_continues_when_inactivity_equals_gap(spark, tables):
    interactions = [
        {"received_at": "2024-01-01T23:45", "channel": None},
        {"received_at": "2024-01-01T23:45", "channel": "Email"},
        {"received_at": "2024-01-02T00:15", "channel": "Email"},
        {"received_at": "2024-01-02T00:45:00.000001", "channel": "Phone"},
    ]
    source = tables(interactions=interactions)
    columns = ["interaction_count", "channel_count", "first_channel"]
    sessions_df = history.interaction_sessions(spark, source)
    assert set(collect_rows(sessions_df, *columns)) == {(3, 1, None), (1, 1, "Phone")}
    longer_gap_df = history.interaction_sessions(spark, source, gap=timedelta(hours=1))
    assert collect_rows(longer_gap_df, *columns) == [(4, 2, None)]


def test_attribution_lookback_window_is_inclusive(spark, tables):
    times = [
        "2023-12-31T23:59:59.999999",
        "2024-01-01",
        "2024-01-31",
        "2024-01-31T00:00:00.000001",
    ]
    source = tables(
        customers=[{}],
        interactions=[{"received_at": "2024-01-01"}, {"received_at": "2024-01-01"}],
        customer_orders=[{"created_at": time} for time in times],
    )
    attributions = collect_rows(
        attribution.order_last_touch(spark, source), "order_id", "interaction_id"
    )
    assert dict(attributions) == {1: None, 2: 2, 3: 2, 4: None}


def test_channel_credits_sum_exactly_to_order_amount(spark, tables):
    interactions = [
        {"channel": c, "received_at": "2024-01-01"} for c in ("Email", "Slack", "Phone")
    ]
    source = tables(
        customers=[{}],
        interactions=interactions,
        customer_orders=[{"created_at": "2024-01-01"}],
    )
    shares = collect_rows(
        attribution.order_channel_credit(spark, source), "channel", "credited_amount"
    )
    assert dict(shares) == {
        "Email": Decimal("3.33"),
        "Slack": Decimal("3.34"),
        "Phone": Decimal("3.33"),
    }


def test_closing_curve_censors_open_leads_at_current_age(spark, tables):
    closed_lead = {"created_at": "2024-01-01", "updated_at": "2024-01-11"}
    open_lead = {"created_at": "2024-12-30"}
    source = tables(
        leads=[
            closed_lead | {"stage": "Won"},
            closed_lead | {"stage": "Lost"},
            open_lead,
        ]
    )
    curve_df = leads.lead_closing_curve(spark, source)
    assert sorted(collect_rows(curve_df, "age_days", "watched_count", "won_share")) == [
        (2, 3, 0.0),
        (10, 2, 0.5),
    ]


def _propagate_win_probabilities(stage_moves):
    """Compute reference win probabilities by fixed-point iteration over the stage transitions."""
    paths = defaultdict(list)
    for _, contact_id, stage, _ in sorted(set(stage_moves), key=lambda move: move[0]):
        if contact_id is not None and stage in STAGES:
            paths[contact_id].append(stage)
    transition_counts = defaultdict(Counter)
    for src, dst in (
        transition for path in paths.values() for transition in pairwise(path)
    ):
        transition_counts[src][dst] += 1
    win_probs = Counter(Won=1.0)
    for stage in OPEN_STAGES * 2000:
        counts = transition_counts[stage]
        win_probs[stage] = sum(
            win_probs[dst] * n / counts.total() for dst, n in counts.items()
        )
    return win_probs


def test_win_probabilities_match_iterative_solution(spark, any_tables):
    win_probs = _propagate_win_probabilities(
        collect_rows(read_table(spark, any_tables, STAGE_MOVES))
    )
    lead_counts = collect_row_counts(read_table(spark, any_tables, LEADS), "stage")
    expected = [
        (s, win_probs[s], lead_counts[(s,)], lead_counts[(s,)] * win_probs[s])
        for s in OPEN_STAGES
    ]
    actual = collect_rows(stages.stage_win_probability(spark, any_tables))
    assert actual == [pytest.approx(row) for row in expected]


def test_stages_in_closed_cycle_have_zero_win_probability():
    probs = {("New", "Won"): 0.25, ("New", "New"): 0.5, ("New", "Contacted"): 0.25}
    probs |= {
        ("Contacted", "Qualified"): 1,
        ("Qualified", "Contacted"): 1,
        ("Lost", "Won"): 1,
    }
    assert stages.solve_win_probabilities(probs) == {
        "New": 0.5,
        "Contacted": 0,
        "Qualified": 0,
    }


def test_totals_refresh_incrementally_from_appended_updates(spark, tables, output):
    payment = {"order_id": 1, "status": "Paid"}
    source = tables(
        customer_orders=[{"status": "Pending"}, {}], order_updates=[payment]
    )
    for _ in range(2):
        assert collect_rows(totals.refresh_customer_totals(spark, source, output)) == [
            (1, 20, 0, 0, 10, 1)
        ]
    initial_files = file_contents(f"{output}/stored_totals")

    refund = {"order_id": 2, "status": "Refunded"}
    write_rows(f"{source}/order_updates.parquet", "order_updates", [payment, refund])
    assert collect_rows(totals.refresh_customer_totals(spark, source, output)) == [
        (1, 10, 0, 10, 0, 2)
    ]
    assert file_contents(f"{output}/stored_totals") == initial_files


def test_totals_refreshed_from_new_files_match_full_rebuild(
    spark, tables, tmp_path, output
):
    source = [tables(), str(tmp_path)]
    daily_batches = [
        ([{"id": 1, "status": "Pending"}], [(9, 1, "Paid"), (4, 2, "Refunded")]),
        ([{"id": 2, "customer_id": 2}], [(3, 1, "Refunded"), (9, 1, "Paid")]),
        ([{"id": 3, "amount": "5.00"}], [(10, 1, "Pending"), (11, 3, "Refunded")]),
    ]
    for day, (orders, updates) in enumerate(daily_batches):
        updates = [
            dict(zip(("update_id", "order_id", "status"), update)) for update in updates
        ]
        for name, rows in (("customer_orders", orders), ("order_updates", updates)):
            (tmp_path / f"{name}.parquet").mkdir(exist_ok=True)
            write_rows(tmp_path / f"{name}.parquet" / f"{day}.parquet", name, rows)
        refreshed = sorted(
            collect_rows(totals.refresh_customer_totals(spark, source, output))
        )
        assert refreshed == sorted(
            collect_rows(totals.refresh_customer_totals(spark, source))
        )
    assert refreshed == [(1, 0, 10, 5, -5, 1), (2, 0, 0, 10, -10, 1)]
    assert len(list((tmp_path / "output").glob("stored_totals*"))) == 1

    write_rows(
        tmp_path / "customer_orders.parquet" / "1.parquet", "customer_orders", []
    )
    assert (
        collect_rows(totals.refresh_customer_totals(spark, source, output))
        == refreshed[:1]
    )


def test_revenue_bridge_classifies_unchanged_revenue_as_flat(spark, tables):
    source = tables(
        customer_orders=[{"created_at": "2024-07-01"}, {"created_at": "2024-10-01"}]
    )
    bridge = collect_rows(revenue.revenue_bridge(spark, source).drop("quarter"))
    assert sorted(bridge) == [("flat", 1, 0), ("new", 1, 10)]
