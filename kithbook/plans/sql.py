"""DuckDB reference queries for each job's result. Tests compare the Spark output against these."""

from kithbook.functions.sql import ORDER_STATUSES, union_all
from kithbook.reports import sql as reports
from kithbook.writes import sql as writes


def _build_query_after_steps(steps: list[tuple[str, str]], query: str) -> str:
    """Wrap ``query`` to run after ``steps``, each a table name and the SQL for its new contents."""
    for index, (table, step_sql) in reversed(list(enumerate(steps))):
        query = f"""
        WITH step_{index} AS MATERIALIZED ({step_sql})
        FROM (WITH {table} AS (FROM step_{index}) FROM ({query}))
        """
    return query


def _build_append_step(table: str, new_rows_sql: str, feed_key: str) -> tuple[str, str]:
    return (
        table,
        f"FROM {table} UNION ALL SELECT * EXCLUDE ({feed_key}) FROM ({new_rows_sql})",
    )


_CONTACT_STEPS = [
    ("contacts", writes.UPSERTED_CONTACTS),
    _build_append_step("interactions", writes.APPENDED_INTERACTIONS, "message_id"),
]
_LEAD_STEPS = [
    _build_append_step("leads", writes.INSERTED_LEADS, "line_id"),
    ("leads", writes.UPDATED_LEADS),
]
_ORDER_STEPS = [
    ("customers", f"SELECT * EXCLUDE (is_new) FROM ({writes.PROMOTED_CUSTOMERS})"),
    _build_append_step("customer_orders", writes.INSERTED_ORDERS, "line_id"),
]

ACTIVITY_AFTER_CONTACT_PLAN = _build_query_after_steps(
    _CONTACT_STEPS, reports.INTERACTIONS_PER_CONTACT
)

OVERVIEW_AFTER_LEAD_PLAN = _build_query_after_steps(_LEAD_STEPS, reports.LEAD_OVERVIEW)

SUMMARY_AFTER_ORDER_PLAN = _build_query_after_steps(
    _ORDER_STEPS, reports.CUSTOMER_SUMMARY
)

PROFILES_AFTER_FULL_RUN = _build_query_after_steps(
    [
        *_CONTACT_STEPS,
        *_LEAD_STEPS,
        *_ORDER_STEPS,
        ("customer_orders", writes.UPDATED_ORDERS),
    ],
    f"""
    SELECT email, name, lead_stage, is_customer, lifetime_value, last_channel
    FROM ({reports.CONTACT_PROFILES})
    """,
)

ANALYSIS_ROW_COUNTS = union_all(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({report_sql})"
    for name, report_sql in {
        "above_average_orders": reports.ABOVE_AVERAGE_ORDERS,
        "contacts_with_interactions": reports.CONTACTS_WITH_INTERACTIONS,
        "contacts_without_interactions": reports.CONTACTS_WITHOUT_INTERACTIONS,
        "orders_per_customer": reports.ORDERS_PER_CUSTOMER,
        "high_average_customers": reports.HIGH_AVERAGE_CUSTOMERS,
        "lead_interaction_counts": reports.LEAD_INTERACTION_COUNTS,
        "customer_tiers": reports.CUSTOMER_TIERS,
        "contact_360": reports.CONTACT_360,
    }.items()
)

# Each migrated rule is enforced on import lines only if no existing order violates it.
_VALID_AFTER_MIGRATIONS = f"""
is_payable
AND (price > 0 OR EXISTS (FROM customer_orders o WHERE o.amount <= 0))
AND (status IS DISTINCT FROM 'Refunded' OR EXISTS (
    FROM customer_orders o WHERE o.status = 'Refunded' AND o.updated_at <= o.created_at))
AND (coalesce(status IN {ORDER_STATUSES}, true) OR status = 'Cancelled' AND NOT EXISTS (
    FROM customer_orders o WHERE o.status NOT IN {ORDER_STATUSES} AND o.status <> 'Cancelled'))
"""

MIGRATED_ORDERS = f"""
SELECT 'stored' AS origin, id AS source_id, *, 'USD' AS currency FROM customer_orders
UNION ALL
SELECT 'import', *, 'USD' FROM ({writes.build_order_insert_query(_VALID_AFTER_MIGRATIONS)})
"""

ROWS_PER_KEY_AFTER_LOADS = union_all(
    f"""
    SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS row_count,
        count({feed_key}) AS added_count, max({timestamp_col}) AS last_at
    FROM (FROM {table} UNION ALL BY NAME FROM ({new_rows_sql})) GROUP BY {key}
    """
    for table, key, timestamp_col, new_rows_sql, feed_key in [
        (
            "interactions",
            "contact_id",
            "received_at",
            writes.APPENDED_INTERACTIONS,
            "message_id",
        ),
        ("leads", "contact_id", "created_at", writes.INSERTED_LEADS, "line_id"),
        (
            "customer_orders",
            "customer_id",
            "created_at",
            writes.INSERTED_ORDERS,
            "line_id",
        ),
    ]
)


def _count_invalid_lines_sql(lines_sql: str) -> str:
    return f"""
    SELECT batch_id, count(*) AS lines, count(*) FILTER (is_valid IS NOT TRUE) AS bad
    FROM ({lines_sql}) GROUP BY batch_id
    """


RETRIED_BATCHES = union_all(
    f"""
    SELECT '{feed}' AS feed, batch_id, early.lines AS line_count, early.bad AS bad_lines_before,
        late.bad AS bad_lines_after, late.bad = 0 AS is_loaded
    FROM ({_count_invalid_lines_sql(lines_sql)}) early JOIN ({_build_query_after_steps(steps, _count_invalid_lines_sql(lines_sql))}) late USING (batch_id)
    WHERE early.bad > 0
    """
    for feed, lines_sql, steps in [
        ("lead_imports", writes.VALIDATED_LEAD_LINES, _CONTACT_STEPS[:1]),
        (
            "order_imports",
            writes.VALIDATED_ORDER_LINES,
            [_CONTACT_STEPS[0], _LEAD_STEPS[0], _ORDER_STEPS[0]],
        ),
    ]
)

PORTAL_PAGES = """
WITH listed AS (
    SELECT k.id AS customer_id, name, o.id, amount, o.status,
        row_number() OVER (PARTITION BY k.id ORDER BY o.created_at DESC NULLS FIRST, o.id DESC) AS n
    FROM customers k JOIN contacts ON contacts.id = contact_id
    LEFT JOIN customer_orders o ON o.customer_id = k.id
), pages AS (
    SELECT customer_id, (n + 19) // 20 AS page_number,
        coalesce(list(id ORDER BY n) FILTER (id IS NOT NULL), []) AS order_ids
    FROM listed GROUP BY ALL
), accounts AS (
    SELECT customer_id, (max(n) + 19) // 20 AS page_count, name, count(id) AS order_count,
        sum(amount) AS total_amount, sum(amount) FILTER (status = 'Paid') AS paid_total,
        sum(amount) FILTER (status = 'Pending') AS pending_total
    FROM listed GROUP BY ALL
)
SELECT customer_id, page_number, page_count, name, order_ids, order_count, total_amount, paid_total,
    pending_total
FROM pages JOIN accounts USING (customer_id)
"""
