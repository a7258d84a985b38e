import pytest

from kithbook.extracts import groups, joins, rows, sql
from tests.support import collect_rows, run_sql

STATED_IN_SQL = {
    rows.lead_outcomes: sql.LEAD_OUTCOMES,
    rows.leads_at_stage: sql.LEADS_AT_STAGE,
    rows.large_orders: sql.LARGE_ORDERS,
    rows.promising_leads: sql.PROMISING_LEADS,
    rows.phone_list: sql.PHONE_LIST,
    rows.order_tiers: sql.ORDER_TIERS,
    rows.stage_snapshot: sql.STAGE_SNAPSHOT,
    rows.customer_tenure: sql.CUSTOMER_TENURE,
    rows.last_touch_per_contact: sql.LAST_TOUCH_PER_CONTACT,
    rows.address_book: sql.ADDRESS_BOOK,
    rows.orders_newest_first: sql.ORDERS_NEWEST_FIRST,
    rows.largest_orders: sql.LARGEST_ORDERS,
    joins.leads_with_contacts: sql.LEADS_WITH_CONTACTS,
    joins.contacts_with_customer_ids: sql.CONTACTS_WITH_CUSTOMER_IDS,
    joins.orders_with_emails: sql.ORDERS_WITH_EMAILS,
    joins.customer_activity: sql.CUSTOMER_ACTIVITY,
    joins.orders_beside_mean: sql.ORDERS_BESIDE_MEAN,
    joins.customers_with_orders: sql.CUSTOMERS_WITH_ORDERS,
    joins.customers_without_orders: sql.CUSTOMERS_WITHOUT_ORDERS,
    joins.lead_customer_flags: sql.LEAD_CUSTOMER_FLAGS,
    joins.lifetime_values: sql.LIFETIME_VALUES,
    joins.leads_per_contact: sql.LEADS_PER_CONTACT,
    joins.leads_beside_interactions: sql.LEADS_BESIDE_INTERACTIONS,
    groups.leads_by_score_and_stage: sql.LEADS_BY_SCORE_AND_STAGE,
    groups.interactions_per_channel: sql.INTERACTIONS_PER_CHANNEL,
    groups.phones_per_company: sql.PHONES_PER_COMPANY,
    groups.touched_contact_ids: sql.TOUCHED_CONTACT_IDS,
    groups.buyer_totals: sql.BUYER_TOTALS,
    groups.buyer_totals_by_status: sql.BUYER_TOTALS_BY_STATUS,
    groups.buyer_net_totals: sql.BUYER_NET_TOTALS,
    groups.mean_order_by_status: sql.MEAN_ORDER_BY_STATUS,
    groups.mean_order: sql.MEAN_ORDER,
    groups.mean_order_by_buyer: sql.MEAN_ORDER_BY_BUYER,
    groups.contacts_never_won: sql.CONTACTS_NEVER_WON,
    groups.buyers_in_arrears: sql.BUYERS_IN_ARREARS,
    groups.above_mean_counts: sql.ABOVE_MEAN_COUNTS,
    groups.buyers_by_order_count: sql.BUYERS_BY_ORDER_COUNT,
    groups.tier_sizes: sql.TIER_SIZES,
    groups.frequent_buyers: sql.FREQUENT_BUYERS,
}


@pytest.mark.parametrize("query", STATED_IN_SQL)
def test_matches_sql(comparisons, query):
    comparisons[query].result()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (rows.address_book, sql.ADDRESS_BOOK),
        (rows.orders_newest_first, sql.ORDERS_NEWEST_FIRST),
        (rows.largest_orders, sql.LARGEST_ORDERS),
    ],
)
def test_sorted_extracts_match_sql_row_order(spark, awkward, query, statement):
    assert collect_rows(query(spark, awkward)) == run_sql(statement, awkward)[1]
