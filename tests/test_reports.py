from decimal import Decimal

import pytest

from kithbook.reports import activity, customers, leads, orders, overview, sql
from tests.support import at, collect_row_counts, collect_rows

STATED_IN_SQL = {
    activity.recent_activity: sql.RECENT_ACTIVITY,
    activity.interactions_per_contact: sql.INTERACTIONS_PER_CONTACT,
    activity.silent_contact_names: sql.CONTACT_NAMES_WITHOUT_INTERACTIONS,
    activity.contacts_with_interactions: sql.CONTACTS_WITH_INTERACTIONS,
    activity.contacts_without_interactions: sql.CONTACTS_WITHOUT_INTERACTIONS,
    leads.hot_leads: sql.HOT_LEADS,
    leads.lead_overview: sql.LEAD_OVERVIEW,
    leads.neglected_leads: sql.NEGLECTED_LEADS,
    leads.recently_touched_leads: sql.RECENTLY_TOUCHED_LEADS,
    leads.lead_interaction_counts: sql.LEAD_INTERACTION_COUNTS,
    overview.contact_360: sql.CONTACT_360,
    overview.contact_profiles: sql.CONTACT_PROFILES,
    orders.above_average_orders: sql.ABOVE_AVERAGE_ORDERS,
    orders.order_history: sql.ORDER_HISTORY,
    orders.order_vs_average: sql.ORDER_VS_AVERAGE,
    orders.latest_order_per_customer: sql.LATEST_ORDER_PER_CUSTOMER,
    orders.orders_for_customer: sql.ORDERS_FOR_CUSTOMER,
    orders.orders_by_status: sql.ORDERS_BY_STATUS,
    customers.orders_per_customer: sql.ORDERS_PER_CUSTOMER,
    customers.high_average_customers: sql.HIGH_AVERAGE_CUSTOMERS,
    customers.customer_tiers: sql.CUSTOMER_TIERS,
    customers.customer_summary: sql.CUSTOMER_SUMMARY,
    customers.big_spenders: sql.BIG_SPENDERS,
}


@pytest.mark.parametrize("query", STATED_IN_SQL)
def test_matches_sql(comparisons, query):
    comparisons[query].result()


def _make_amount_rows(*amounts, **common_fields):
    return [{"amount": amount, **common_fields} for amount in amounts]


def _recency_sort_key(time):
    return (time is not None, time and -time.timestamp())


@pytest.mark.parametrize(
    ("report", "columns", "key"),
    [
        (activity.recent_activity, ["received_at"], _recency_sort_key),
        (activity.interactions_per_contact, ["interaction_count"], lambda n: -n),
        (leads.lead_overview, ["interaction_count"], lambda n: n),
        (leads.recently_touched_leads, ["updated_at"], _recency_sort_key),
        (orders.order_history, ["created_at"], _recency_sort_key),
        (orders.latest_order_per_customer, ["customer_id"], lambda n: n),
        (orders.above_average_orders, ["amount"], lambda n: -n),
        (orders.order_vs_average, ["diff_from_avg"], lambda n: -n),
        (customers.orders_per_customer, ["order_count"], lambda n: -n),
        (customers.high_average_customers, ["avg_total"], lambda n: -n),
        (customers.customer_tiers, ["lifetime_value"], lambda n: -n),
        (
            overview.contact_360,
            ["lifetime_value", "name"],
            lambda value, name: (-value, name),
        ),
    ],
)
def test_report_rows_are_sorted(spark, awkward, report, columns, key):
    sort_keys = [key(*row) for row in collect_rows(report(spark, awkward), *columns)]
    assert len(sort_keys) > 1
    assert sort_keys == sorted(sort_keys)


def test_contact_360_returns_expected_rows(spark, tables):
    source = tables(
        contacts=[{"name": "A"}, {"name": "B"}, {"name": "C"}],
        leads=[
            {"stage": "Won"},
            {"stage": "Won"},
            {"contact_id": 2},
            {"contact_id": 9},
        ],
        customers=[{"id": 7, "status": "Churned"}],
        customer_orders=_make_amount_rows(
            "320.00", "180.00", customer_id=7, status="Refunded"
        ),
        interactions=[
            {"channel": "Email", "received_at": "2024-05-01"},
            {"channel": "Slack", "received_at": "2024-05-01"},
            {"contact_id": 2, "channel": "Phone", "received_at": None},
            {"contact_id": 2, "channel": "Email", "received_at": "2024-12-31"},
        ],
    )
    assert collect_rows(overview.contact_360(spark, source)) == [
        ("A", "Won", True, Decimal("500.00"), "Slack"),
        ("A", "Won", True, Decimal("500.00"), "Slack"),
        ("B", "New", False, Decimal("0.00"), "Phone"),
        ("C", None, False, Decimal("0.00"), None),
    ]


def test_average_is_rounded_once(spark, tables):
    source = tables(
        customer_orders=_make_amount_rows(*["0.01"] * 10_000, *["0.00"] * 10_001)
    )
    assert collect_row_counts(orders.order_vs_average(spark, source), "avg_amount") == {
        (0,): 20_001
    }


def test_above_average_orders_strictly_exceed_unrounded_average(spark, tables):
    source = tables(customer_orders=_make_amount_rows("0.99", *["1.00"] * 29_999))
    assert orders.above_average_orders(spark, source).count() == 29_999
    uniform_source = tables(
        customer_orders=_make_amount_rows("99999999.99", "99999999.99")
    )
    assert orders.above_average_orders(spark, uniform_source).isEmpty()


def test_high_average_customers_uses_unrounded_average(spark, tables):
    source = tables(
        customer_orders=_make_amount_rows(
            "100.00", "100.00", "100.00", "100.01", customer_id=1
        )
        + _make_amount_rows("100.00", "100.00", "100.01", customer_id=2)
        + _make_amount_rows("100.00", customer_id=3)
    )
    assert collect_rows(customers.high_average_customers(spark, source)) == [
        (2, 100),
        (1, 100),
    ]


def test_tier_thresholds_are_inclusive_and_configurable(spark, tables):
    totals = ["500.00", "499.99", "200.00", "199.99"]
    source = tables(
        customer_orders=[
            {"customer_id": i, "amount": total} for i, total in enumerate(totals)
        ]
    )

    def get_tiers(**thresholds):
        return [
            row.tier
            for row in customers.customer_tiers(spark, source, **thresholds).collect()
        ]

    assert get_tiers() == ["Gold", "Silver", "Silver", "Bronze"]
    assert get_tiers(gold=Decimal(200), silver=Decimal(1)) == [
        "Gold",
        "Gold",
        "Gold",
        "Silver",
    ]


def test_big_spenders_average_excludes_customers_without_paid_orders(spark, tables):
    source = tables(
        contacts=[{"name": name} for name in "ABC"],
        customers=[{"contact_id": contact_id} for contact_id in (1, 2, 3)],
        customer_orders=[
            {"customer_id": 1, "amount": "140.00"},
            {"customer_id": 2, "amount": "160.00"},
            {"customer_id": 3, "amount": "900.00", "status": "Pending"},
        ],
    )
    assert collect_rows(customers.big_spenders(spark, source)) == [("B", 160)]
    assert ("C", 1, 900, None, 900) in collect_rows(
        customers.customer_summary(spark, source)
    )


def test_inactive_contact_sharing_active_name_is_reported_only_by_id(spark, tables):
    source = tables(contacts=[{"name": "Kim"}, {"name": "Kim"}], interactions=[{}])
    assert collect_rows(activity.interactions_per_contact(spark, source)) == [
        ("Kim", 1)
    ]
    assert activity.silent_contact_names(spark, source).isEmpty()
    assert collect_rows(
        activity.contacts_without_interactions(spark, source), "id"
    ) == [(2,)]


def test_interactions_are_counted_for_each_duplicate_lead(spark, tables):
    source = tables(contacts=[{}], leads=[{}, {}], interactions=[{}, {}, {}])
    assert collect_rows(leads.lead_overview(spark, source), "interaction_count") == [
        (6,)
    ]
    assert collect_rows(
        leads.lead_interaction_counts(spark, source), "n_interactions"
    ) == [(3,), (3,)]


def test_lead_scores_sort_lexicographically(spark, tables):
    source = tables(
        contacts=[{}], leads=[{"lead_score": s} for s in ("Cold", "Warm", "Hot")]
    )
    scores = collect_rows(leads.lead_interaction_counts(spark, source), "lead_score")
    assert scores == [("Warm",), ("Hot",), ("Cold",)]


def test_order_history_breaks_timestamp_ties_by_descending_id(spark, tables):
    tied_orders = _make_amount_rows("1.00", "2.00", "3.00", created_at="2024-01-01")
    source = tables(contacts=[{}], customers=[{}], customer_orders=tied_orders)
    assert collect_rows(orders.order_history(spark, source), "amount") == [
        (3,),
        (2,),
        (1,),
    ]


@pytest.mark.parametrize("orphan_count", [0, 3, 200])
def test_recent_activity_excludes_orphans_before_limit(spark, tables, orphan_count):
    matched = [{"received_at": f"2024-01-{day:02}"} for day in range(1, 9)] + [
        {"received_at": None}
    ]
    orphans = [{"contact_id": 99, "received_at": "2024-06-01"}] * orphan_count
    source = tables(contacts=[{}], interactions=matched + orphans)
    timestamps = collect_rows(
        activity.recent_activity(spark, source, limit=3), "received_at"
    )
    assert timestamps == [(None,), (at("2024-01-08"),), (at("2024-01-07"),)]
