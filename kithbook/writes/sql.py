"""DuckDB reference queries for each write. Tests compare the Spark output against these."""

from kithbook.functions.sql import (
    CHANNELS,
    CLOCK,
    CLOCK_DATE,
    LEAD_SCORES,
    ORDER_STATUSES,
    PARSED_AMOUNT,
    STAGES,
    fold_case,
    union_all,
)
from kithbook.schema import (
    CONTACTS,
    CUSTOMERS,
    INTERACTIONS,
    LEADS,
    ORDERS,
    Table,
    children_of,
)


def next_id(table: Table, order_by: str) -> str:
    """Build SQL for sequential ids after the highest stored or referenced non-sentinel id."""
    max_id_query = f"(SELECT greatest(max(id), 0) FROM {table.name})"
    foreign_key_queries = [
        f"SELECT {field.name} FROM {child.name}" for child, field in children_of(table)
    ]
    return f"""
    (SELECT max(id) FROM ({union_all([max_id_query, *foreign_key_queries])}) AS used (id)
     WHERE id <= ({max_id_query}::HUGEINT + {2**63 - 1}) // 2) + row_number() OVER (ORDER BY {order_by})
    """


def _filter_valid_batches(lines_query: str, is_valid: str) -> str:
    return f"""
    FROM ({lines_query}) QUALIFY bool_and(coalesce({is_valid}, false)) OVER (PARTITION BY batch_id)
    """


_AUDIT_TIMESTAMPS = f"{CLOCK} AS created_at, {CLOCK} AS updated_at"

VALID_CONTACT_LINES = _filter_valid_batches(
    """
    SELECT *, count(*) OVER (PARTITION BY batch_id, email) AS copies
    FROM (SELECT DISTINCT * FROM contact_imports)
    """,
    "name IS NOT NULL AND email IS NOT NULL AND copies = 1",
)


def build_contact_upsert_query(lines_query: str, sequence_col: str) -> str:
    return f"""
    WITH net AS (
        SELECT email, min({sequence_col}) AS first_seen, first(name ORDER BY {sequence_col}) AS name,
            last(company ORDER BY {sequence_col}) AS company, last(phone ORDER BY {sequence_col}) AS phone
        FROM ({lines_query}) GROUP BY email
    )
    SELECT * FROM contacts ANTI JOIN net USING (email)
    UNION ALL
    SELECT id, contacts.name, email, net.company, net.phone, created_at, {CLOCK}
    FROM contacts JOIN net USING (email)
    UNION ALL
    SELECT {next_id(CONTACTS, "first_seen, email")}, name, email, company, phone, {_AUDIT_TIMESTAMPS}
    FROM net ANTI JOIN contacts USING (email)
    """


UPSERTED_CONTACTS = build_contact_upsert_query(VALID_CONTACT_LINES, "batch_id")

INSERTED_CONTACTS = f"""
WITH RECURSIVE fresh AS (
    {_filter_valid_batches(VALID_CONTACT_LINES, "email NOT IN (SELECT email FROM contacts)")}
), queue AS MATERIALIZED (
    SELECT batch_id, list(email) AS emails, row_number() OVER (ORDER BY batch_id) AS turn
    FROM fresh GROUP BY batch_id
), replay (turn, taken, winner) AS (
    SELECT 0::BIGINT, []::TEXT[], NULL::BIGINT
    UNION ALL
    SELECT queue.turn, if(list_has_any(taken, emails), taken, taken || emails),
        if(list_has_any(taken, emails), NULL, batch_id)
    FROM replay JOIN queue ON queue.turn = replay.turn + 1
)
SELECT line_id, {next_id(CONTACTS, "batch_id, line_id")} AS id, name, email, company, phone,
    {_AUDIT_TIMESTAMPS}
FROM fresh SEMI JOIN replay ON winner = batch_id
"""

_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-][01]\d:[0-5]\d)"
)

VALIDATED_MESSAGES = f"""
SELECT message_id, contact_id, arrived_at, body ->> 'channel' AS channel, body ->> 'notes' AS notes,
    json_exists(body, 'received_at') AS states_time, body ->> 'received_at' AS time_text,
    if(regexp_full_match(time_text, '{_TIMESTAMP_PATTERN}'), try_cast(time_text AS TIMESTAMPTZ), NULL)
        AS stated_time,
    CASE
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'bad_payload'
        WHEN NOT EXISTS (FROM contacts WHERE id = contact_id) THEN 'unknown_contact'
        WHEN channel NOT IN {CHANNELS} THEN 'bad_channel'
        WHEN time_text IS NOT NULL AND stated_time IS NULL THEN 'bad_time'
        ELSE 'accepted'
    END AS outcome
FROM (SELECT DISTINCT *, if(json_valid(payload), payload, NULL) AS body FROM interaction_feed)
"""

APPENDED_INTERACTIONS = f"""
SELECT message_id, {next_id(INTERACTIONS, "message_id")} AS id, contact_id, channel, notes,
    if(states_time, stated_time, {CLOCK}) AS received_at
FROM ({VALIDATED_MESSAGES}) WHERE outcome = 'accepted'
"""

VALIDATED_LEAD_LINES = f"""
SELECT DISTINCT line.*, id AS contact_id,
    id IS NOT NULL AND lead_score IN {LEAD_SCORES} AND coalesce(stage IN {STAGES}, true) AS is_valid
FROM lead_imports line LEFT JOIN contacts USING (email)
"""

INSERTED_LEADS = f"""
SELECT line_id, {next_id(LEADS, "line_id")} AS id, contact_id, lead_score,
    coalesce(stage, 'New') AS stage, source, {_AUDIT_TIMESTAMPS}
FROM ({_filter_valid_batches(VALIDATED_LEAD_LINES, "is_valid")})
"""

VALIDATED_ORDER_LINES = f"""
SELECT DISTINCT line.*, k.id AS customer_id, {PARSED_AMOUNT} AS price,
    k.id IS NOT NULL AND price >= 0 AS is_payable,
    is_payable AND coalesce(line.status IN {ORDER_STATUSES}, true) AS is_valid
FROM order_imports line
LEFT JOIN contacts person USING (email)
LEFT JOIN customers k ON k.contact_id = person.id
"""


def build_order_insert_query(is_valid: str) -> str:
    return f"""
    SELECT line_id, {next_id(ORDERS, "line_id")} AS id, customer_id, description, price AS amount,
        coalesce(status, 'Pending') AS status, {_AUDIT_TIMESTAMPS}
    FROM ({_filter_valid_batches(VALIDATED_ORDER_LINES, is_valid)})
    """


INSERTED_ORDERS = build_order_insert_query("is_valid")

UPDATED_LEADS = f"""
SELECT id, contact_id, lead_score, coalesce(new_stage, stage) AS stage, source, created_at,
    if(new_stage IS NULL, updated_at, {CLOCK}) AS updated_at
FROM leads LEFT JOIN (
    SELECT contact_id, last(stage ORDER BY move_id) AS new_stage
    FROM stage_moves WHERE stage IN {STAGES} GROUP BY contact_id
) USING (contact_id)
"""

UPDATED_ORDERS = f"""
SELECT id, customer_id, description, amount, coalesce(new_status, status) AS status, created_at,
    if(new_status IS NULL, updated_at, {CLOCK}) AS updated_at
FROM customer_orders LEFT JOIN (
    SELECT order_id, last(status ORDER BY update_id) AS new_status
    FROM order_updates WHERE status IN {ORDER_STATUSES} GROUP BY order_id
) ON order_id = id
"""

PROMOTED_CUSTOMERS = f"""
SELECT *, false AS is_new FROM customers
UNION ALL
SELECT {next_id(CUSTOMERS, "person.id")}, person.id, {CLOCK_DATE}, 'Active', {CLOCK}, true
FROM contacts person
SEMI JOIN leads l ON l.contact_id = person.id AND l.stage = 'Won'
ANTI JOIN customers k ON k.contact_id = person.id
"""

ROWS_PER_KEY = union_all(
    f"""
    SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS row_count,
        min(id) AS min_id, max(id) AS max_id
    FROM {table} GROUP BY {key}
    """
    for table, key in [
        ("customer_orders", "customer_id"),
        ("interactions", "contact_id"),
        ("leads", "contact_id"),
    ]
)

ERASURE_RECEIPTS = f"""
WITH people AS (SELECT id, {fold_case("email")} AS key FROM contacts),
requests AS (
    SELECT *,
        CASE
            WHEN key IS NULL THEN 'invalid'
            WHEN request_id > min(request_id) OVER (PARTITION BY key) THEN 'repeat'
            ELSE if(key IN (SELECT key FROM people), 'erased', 'not_found')
        END AS outcome
    FROM (SELECT DISTINCT request_id, {fold_case("email")} AS key FROM erasure_requests)
), held (contact_id, kind, amount) AS (
    SELECT id, 'contact', NULL FROM contacts
    UNION ALL SELECT contact_id, 'interaction', NULL FROM interactions
    UNION ALL SELECT contact_id, 'lead', NULL FROM leads
    UNION ALL SELECT contact_id, 'customer', NULL FROM customers
    UNION ALL SELECT contact_id, 'order', amount
        FROM customer_orders JOIN customers ON customers.id = customer_id
)
SELECT request_id, outcome,
    count(*) FILTER (kind = 'contact') AS contact_count,
    count(*) FILTER (kind = 'interaction') AS interaction_count,
    count(*) FILTER (kind = 'lead') AS lead_count,
    count(*) FILTER (kind = 'customer') AS customer_count,
    count(*) FILTER (kind = 'order') AS order_count,
    coalesce(sum(amount), 0)::DECIMAL(20, 2) AS order_total
FROM requests
LEFT JOIN people ON people.key = if(outcome = 'erased', requests.key, NULL)
LEFT JOIN held ON contact_id = people.id
GROUP BY ALL
"""
