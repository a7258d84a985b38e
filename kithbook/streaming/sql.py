"""DuckDB reference queries for each stream's final result, used to test the Spark output."""

from kithbook.functions.sql import CLOCK, STAGES, tier, total_where, utc_date
from kithbook.writes.sql import VALIDATED_MESSAGES, build_contact_upsert_query

MESSAGE_OUTCOMES = f"""
SELECT message_id, contact_id, outcome, if(outcome = 'accepted', channel, NULL) AS channel,
    if(outcome = 'accepted', if(states_time, stated_time, arrived_at), NULL) AS received_at
FROM ({VALIDATED_MESSAGES})
"""

CONTACTS_AFTER_EACH_LINE = build_contact_upsert_query(
    "FROM contact_imports WHERE name IS NOT NULL AND email IS NOT NULL", "line_id"
)

LATEST_STAGES = f"""
SELECT contact_id, last(stage ORDER BY move_id) AS stage, max(move_id) AS last_move_id,
    count(DISTINCT move_id) AS move_count, min(move_id) FILTER (stage = 'Won') AS first_won_move_id,
    bool_or(stage = 'Won' AND contact_id NOT IN (SELECT contact_id FROM customers))
        AS is_new_customer
FROM stage_moves SEMI JOIN leads USING (contact_id) WHERE stage IN {STAGES} GROUP BY contact_id
"""

CONTACT_ACTIVITY = """
SELECT contact_id, count(*) OVER (PARTITION BY contact_id) AS interaction_count,
    id AS last_interaction_id, channel AS last_channel, received_at AS last_received_at
FROM interactions
QUALIFY 1 = row_number() OVER (
    PARTITION BY contact_id ORDER BY received_at DESC NULLS FIRST, id DESC)
"""

DAILY_CHANNEL_COUNTS = f"""
SELECT {utc_date("received_at")} AS activity_date, channel, count(*) AS interaction_count,
    count(DISTINCT contact_id) AS contact_count
FROM interactions WHERE received_at IS NOT NULL GROUP BY ALL
"""

NAMED_CUSTOMER_TIERS = f"""
SELECT customer_id, name, count(*) AS order_count, {total_where("true")} AS lifetime_value,
    {tier("lifetime_value")} AS tier
FROM customer_orders
LEFT JOIN customers k ON k.id = customer_id
LEFT JOIN contacts person ON person.id = k.contact_id
GROUP BY customer_id, name
"""

UNANSWERED_LEADS = f"""
SELECT id AS lead_id, contact_id, lead_score, created_at + INTERVAL 72 HOURS AS due_at
FROM leads l
WHERE lead_score IN ('Hot', 'Warm') AND due_at <= {CLOCK} AND NOT EXISTS (
    FROM interactions i
    WHERE i.contact_id = l.contact_id AND received_at BETWEEN created_at AND due_at)
"""
