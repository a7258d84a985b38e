"""Golden end-to-end test: run the full pipeline on four fictional contacts and check each report.

All expected rows are calculated by hand.
"""

from collections import Counter

import pytest

from kithbook.functions.times import DEFAULT_CLOCK as NOW
from kithbook.plans.jobs import FULL_RUN_PLAN, run_all_in_order
from tests.support import collect_row_counts, write_tables

LEADS = [
    ("A", "Hot", "Won", "Email"),
    ("B", "Warm", "Won", "Referral"),
    ("C", "Cold", None, "Email"),
    ("D", "Warm", None, "Marketplace"),
]
MOVES = [(3, "Contacted"), (5, "Contacted"), (3, "Qualified")]
ORDERS = [
    ("A", "scoring", 320, "Paid"),
    ("A", "booking", 180, "Paid"),
    ("A", "upkeep", 250, "Pending"),
    ("B", "booking", 180, "Paid"),
    ("B", "setup", 90, "Pending"),
]

ZERO_INTERACTION_COUNTS = [(name, 0) for name in "ABCD"]
LEADS_AFTER_MOVES = [
    ("A", "Hot", "Won"),
    ("B", "Warm", "Won"),
    ("C", "Cold", "Qualified"),
    ("D", "Warm", "New"),
]
EXPECTED = {
    "recent_activity": [],
    "interactions_per_contact": ZERO_INTERACTION_COUNTS,
    "silent_contact_names": ZERO_INTERACTION_COUNTS,
    "contacts_with_interactions": [],
    "contacts_without_interactions": [
        (n, name, f"{name}@x") for n, name in enumerate("ABCD", 1)
    ],
    "hot_leads": [("A", "A@x", "Won", "Email")],
    "lead_overview": [(*lead, 0) for lead in LEADS_AFTER_MOVES],
    "lead_interaction_counts": [(*lead, 0) for lead in LEADS_AFTER_MOVES],
    "neglected_leads": [(*lead, 0) for lead in LEADS_AFTER_MOVES if lead[0] != "C"],
    "recently_touched_leads": [(*lead, NOW) for lead in LEADS_AFTER_MOVES],
    "orders_per_customer": [(1, 1, 3), (2, 2, 2)],
    "high_average_customers": [(1, 250), (2, 135)],
    "customer_tiers": [(1, 750, "Gold"), (2, 270, "Silver")],
    "customer_summary": [("A", 3, 750, 500, 250), ("B", 2, 270, 180, 90)],
    "big_spenders": [("A", 500)],
    "order_history": [(*order, NOW) for order in ORDERS],
    "latest_order_per_customer": [
        (1, "A", "upkeep", 250, NOW),
        (2, "B", "setup", 90, NOW),
    ],
    "above_average_orders": [
        (1, 1, "scoring", 320, "Paid"),
        (3, 1, "upkeep", 250, "Pending"),
    ],
    "order_vs_average": [
        (1, "scoring", 320, 204, 116),
        (3, "upkeep", 250, 204, 46),
        (2, "booking", 180, 204, -24),
        (4, "booking", 180, 204, -24),
        (5, "setup", 90, 204, -114),
    ],
    "contact_360": [
        ("A", "Won", True, 750, None),
        ("B", "Won", True, 270, None),
        ("C", "Qualified", False, 0, None),
        ("D", "New", False, 0, None),
    ],
}


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    source = write_tables(
        tmp_path_factory.mktemp("first-day"),
        contacts=[{"name": name, "email": f"{name}@x"} for name in "ABCD"],
        lead_imports=[
            {
                "email": f"{name}@x",
                "lead_score": score,
                "stage": stage,
                "source": lead_source,
            }
            for name, score, stage, lead_source in LEADS
        ],
        stage_moves=[
            {"contact_id": contact_id, "stage": stage} for contact_id, stage in MOVES
        ],
        order_imports=[
            {
                "email": f"{name}@x",
                "description": service,
                "amount": str(amount),
                "status": status,
            }
            for name, service, amount, status in ORDERS
        ],
    )
    output = str(tmp_path_factory.mktemp("first-day-output"))
    run_all_in_order(spark, source, output)
    return output


@pytest.mark.parametrize("name", [report.__name__ for report in FULL_RUN_PLAN.reports])
def test_published_report_matches_expected_rows(spark, published, name):
    assert collect_row_counts(
        spark.read.parquet(f"{published}/reports/{name}")
    ) == Counter(EXPECTED[name])
