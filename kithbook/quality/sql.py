"""DuckDB reference queries for the quality checks. Tests compare the Spark results to these."""

from kithbook.functions.sql import (
    AMOUNT_IS_NUMBER,
    CHANNELS,
    CUSTOMER_STATUSES,
    LEAD_SCORES,
    ORDER_STATUSES,
    PARSED_AMOUNT,
    STAGES,
    union_all,
)
from kithbook.schema import ALL_TABLES, STORED_TABLES

_KEYS = {table.name: table.key for table in ALL_TABLES}


def _build_violations_query(table: str, column: str, condition: str) -> str:
    return f"""
    SELECT DISTINCT '{table}' AS table_name, '{column}' AS column_name, {_KEYS[table]} AS row_id,
        {column} AS value
    FROM {table} WHERE {column} {condition}
    """


MISSING_VALUES = union_all(
    f"SELECT * EXCLUDE (value) FROM ({_build_violations_query(table, column, 'IS NULL')})"
    for table, *columns in [
        ("contact_imports", "name", "email"),
        ("lead_imports", "email", "lead_score"),
        ("order_imports", "email", "amount"),
        ("stage_moves", "contact_id", "stage"),
        ("order_updates", "order_id", "status"),
        ("interaction_feed", "contact_id", "payload"),
    ]
    for column in columns
)

DISALLOWED_VALUES = union_all(
    _build_violations_query(table, column, f"NOT IN {allowed}")
    for column, allowed, *tables in [
        ("channel", CHANNELS, "interactions"),
        ("lead_score", LEAD_SCORES, "leads", "lead_imports"),
        ("stage", STAGES, "leads", "lead_imports", "stage_moves"),
        ("status", CUSTOMER_STATUSES, "customers"),
        ("status", ORDER_STATUSES, "customer_orders", "order_imports", "order_updates"),
    ]
    for table in tables
)

ORPHANS = union_all(
    _build_violations_query(
        table, column, f"IS NOT NULL AND {column} NOT IN (SELECT id FROM {parent})"
    )
    for column, parent, *tables in [
        ("contact_id", "contacts", "interactions", "leads", "customers"),
        ("contact_id", "contacts", "stage_moves", "interaction_feed"),
        ("customer_id", "customers", "customer_orders"),
        ("order_id", "customer_orders", "order_updates"),
    ]
    for table in tables
)

PRIMARY_KEY_VIOLATIONS = union_all(f"""
    SELECT '{table}' AS table_name, {key} AS row_id, count(*) AS row_count
    FROM {table} GROUP BY {key} HAVING count(*) > 1 OR {key} IS NULL
    """ for table, key in _KEYS.items())

UNIQUENESS_VIOLATIONS = """
SELECT *, count(*) OVER (PARTITION BY rule, value) AS holders
FROM (
    SELECT 'unique_email', 'contacts', id, email FROM contacts
    UNION SELECT 'unique_email', 'contact_imports', line_id, email FROM contact_imports
    UNION SELECT 'unique_customer_contact', 'customers', id, contact_id::TEXT FROM customers
    UNION SELECT 'unique_customer_contact', 'leads', id, contact_id::TEXT FROM leads
        WHERE stage = 'Won'
) AS claims (rule, table_name, row_id, value)
WHERE value IS NOT NULL
QUALIFY holders > 1
"""

INVALID_AMOUNTS = f"""
SELECT 'order_imports' AS table_name, line_id AS row_id,
    CASE
        WHEN NOT {AMOUNT_IS_NUMBER} THEN 'not_a_number'
        WHEN {PARSED_AMOUNT} IS NULL THEN 'out_of_range'
        ELSE 'negative'
    END AS rule,
    amount AS value
FROM order_imports WHERE amount IS NOT NULL AND coalesce({PARSED_AMOUNT} < 0, true)
UNION
SELECT 'customer_orders', id, 'negative', amount::TEXT FROM customer_orders WHERE amount < 0
"""

NEGATIVE_AMOUNTS = f"""
SELECT * REPLACE ('negative' AS rule) FROM ({INVALID_AMOUNTS})
WHERE rule = 'negative' OR (rule = 'out_of_range' AND try_cast(value AS DOUBLE) < 0)
"""

OVERSIZED_AMOUNTS = f"FROM ({INVALID_AMOUNTS}) WHERE rule = 'out_of_range'"

CHANNEL_RULE_VIOLATIONS = union_all(
    f"""
    SELECT 'interactions' AS table_name, '{rule}' AS rule, id AS row_id, channel AS value
    FROM interactions WHERE {violation_condition}
    """
    for rule, violation_condition in [
        ("channel_check", f"channel NOT IN {CHANNELS}"),
        (
            "channel_check_no_meeting",
            f"channel NOT IN {CHANNELS} OR channel = 'Meeting'",
        ),
    ]
)

_COLUMN_COUNTS = union_all(f"""
    SELECT '{table.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count
    FROM {table.name}
    """ for table in STORED_TABLES for column in table.columns)

COLUMN_PROFILES = f"""
SELECT table_name, column_name,
    CASE
        WHEN column_name IN ('id', 'contact_id', 'customer_id') THEN 'bigint'
        WHEN suffix(column_name, '_at') THEN 'timestamp'
        WHEN column_name = 'since' THEN 'date'
        WHEN column_name = 'amount' THEN 'decimal(10,2)'
        ELSE 'string'
    END AS data_type,
    data_type = 'bigint'
        OR column_name IN ('name', 'email', 'lead_score', 'stage', 'status', 'amount')
        AS is_required,
    row_count, null_count
FROM ({_COLUMN_COUNTS})
"""

ROWS_WITHOUT_A_CONTACT = union_all(
    f"""
    SELECT '{table}' AS table_name, id AS row_id, {foreign_key} AS parent_id
    FROM {table} WHERE {foreign_key} NOT IN (SELECT id FROM {parents})
    """
    for foreign_key, parents, *tables in [
        ("contact_id", "contacts", "interactions", "leads", "customers"),
        (
            "customer_id",
            "customers SEMI JOIN contacts p ON p.id = contact_id",
            "customer_orders",
        ),
    ]
    for table in tables
)
