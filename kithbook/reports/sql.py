"""DuckDB reference queries for the reports. Tests compare the Spark results to these."""

from kithbook.functions.sql import mean_rounded_to_cents, tier

_INTERACTION_COUNT = (
    "(SELECT count(*) FROM interactions i WHERE i.contact_id = person.id)"
)
_CONTACT_LEADS_JOIN = "contacts person JOIN leads l ON l.contact_id = person.id"
_NAMED_CUSTOMERS = "(SELECT k.id AS customer_id, name FROM customers k JOIN contacts p ON p.id = contact_id)"

RECENT_ACTIVITY = """
SELECT name, channel, notes, received_at
FROM contacts person JOIN interactions i ON i.contact_id = person.id
QUALIFY row_number() OVER (ORDER BY received_at DESC NULLS FIRST, i.id DESC) <= 5
"""

INTERACTIONS_PER_CONTACT = f"""
SELECT name, sum({_INTERACTION_COUNT})::BIGINT AS interaction_count FROM contacts person GROUP BY name
"""

CONTACT_NAMES_WITHOUT_INTERACTIONS = (
    f"FROM ({INTERACTIONS_PER_CONTACT}) WHERE interaction_count = 0"
)

CONTACTS_WITH_INTERACTIONS = (
    f"SELECT id, name, email FROM contacts person WHERE {_INTERACTION_COUNT} > 0"
)

CONTACTS_WITHOUT_INTERACTIONS = (
    f"SELECT id, name, email FROM contacts person WHERE {_INTERACTION_COUNT} = 0"
)

HOT_LEADS = f"SELECT name, email, stage, source FROM {_CONTACT_LEADS_JOIN} WHERE lead_score = 'Hot'"

LEAD_INTERACTION_COUNTS = f"""
SELECT name, lead_score, stage, {_INTERACTION_COUNT} AS n_interactions FROM {_CONTACT_LEADS_JOIN}
"""

LEAD_OVERVIEW = f"""
SELECT name, lead_score, stage, sum(n_interactions)::BIGINT AS interaction_count
FROM ({LEAD_INTERACTION_COUNTS}) GROUP BY ALL
"""

NEGLECTED_LEADS = f"""
FROM ({LEAD_OVERVIEW}) WHERE interaction_count = 0 AND lead_score IN ('Hot', 'Warm')
"""

RECENTLY_TOUCHED_LEADS = (
    f"SELECT name, lead_score, stage, l.updated_at FROM {_CONTACT_LEADS_JOIN}"
)

ORDERS_FOR_CUSTOMER = "FROM customer_orders WHERE customer_id = 42"

ORDERS_BY_STATUS = "FROM customer_orders WHERE status = 'Paid'"

ORDER_HISTORY = f"""
SELECT name, description, amount, status, created_at
FROM customer_orders JOIN {_NAMED_CUSTOMERS} USING (customer_id)
"""

LATEST_ORDER_PER_CUSTOMER = f"""
SELECT customer_id, name, description, amount, created_at
FROM customer_orders JOIN {_NAMED_CUSTOMERS} USING (customer_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_id ORDER BY created_at DESC NULLS FIRST, id DESC)
"""

ABOVE_AVERAGE_ORDERS = """
SELECT id, customer_id, description, amount, status FROM customer_orders
QUALIFY amount::DECIMAL(38, 2) * count(*) OVER () > sum(amount) OVER ()
"""

ORDER_VS_AVERAGE = f"""
SELECT id, description, amount, {mean_rounded_to_cents("total", "n")} AS avg_amount,
    amount - avg_amount AS diff_from_avg
FROM (SELECT *, sum(amount) OVER () AS total, count(*) OVER () AS n FROM customer_orders)
"""

ORDERS_PER_CUSTOMER = """
SELECT k.id, k.contact_id, count(purchase.id) AS order_count
FROM customers k LEFT JOIN customer_orders purchase ON purchase.customer_id = k.id GROUP BY ALL
"""

HIGH_AVERAGE_CUSTOMERS = f"""
SELECT customer_id, {mean_rounded_to_cents("sum(amount)", "count(*)")} AS avg_total
FROM customer_orders GROUP BY customer_id HAVING sum(amount) > 100 * count(*)
"""

CUSTOMER_TIERS = f"""
SELECT customer_id, sum(amount)::DECIMAL(20, 2) AS lifetime_value,
    {tier("sum(amount)")} AS tier
FROM customer_orders GROUP BY customer_id
"""

CUSTOMER_SUMMARY = f"""
SELECT name, count(id) AS order_count, sum(amount)::DECIMAL(20, 2) AS total_amount,
    sum(if(status = 'Paid', amount, NULL))::DECIMAL(20, 2) AS paid_total,
    sum(if(status = 'Pending', amount, NULL))::DECIMAL(20, 2) AS pending_total
FROM {_NAMED_CUSTOMERS} LEFT JOIN customer_orders USING (customer_id) GROUP BY name
"""

BIG_SPENDERS = f"""
SELECT name, paid::DECIMAL(20, 2) AS paid_total
FROM (SELECT customer_id, sum(amount) AS paid FROM ({ORDERS_BY_STATUS}) GROUP BY ALL)
JOIN {_NAMED_CUSTOMERS} USING (customer_id)
QUALIFY paid * count(*) OVER () > sum(paid) OVER ()
"""

CONTACT_PROFILES = """
SELECT person.id AS contact_id, l.id AS lead_id, l.stage AS lead_stage, email, name,
    person.id IN (SELECT contact_id FROM customers) AS is_customer,
    (SELECT coalesce(sum(amount), 0)::DECIMAL(20, 2)
     FROM customers k JOIN customer_orders ON customer_id = k.id
     WHERE k.contact_id = person.id) AS lifetime_value,
    (SELECT channel FROM interactions i WHERE i.contact_id = person.id
     ORDER BY received_at DESC NULLS FIRST, i.id DESC LIMIT 1) AS last_channel
FROM contacts person LEFT JOIN leads l ON l.contact_id = person.id
"""

CONTACT_360 = f"""
SELECT name, lead_stage, is_customer, lifetime_value, last_channel FROM ({CONTACT_PROFILES})
"""
