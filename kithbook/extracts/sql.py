"""Reference DuckDB SQL for each extract. The tests compare the Spark output with these queries."""

from kithbook.functions.sql import (
    CLOCK,
    CLOCK_DATE,
    mean_rounded_to_cents,
    tier,
    total_where,
)

_MEAN_AMOUNT = f"{mean_rounded_to_cents('sum(amount)', 'count(*)')} AS avg_amount"

LEAD_OUTCOMES = (
    "SELECT id AS lead_id, stage AS lead_stage, stage = 'Won' AS is_won FROM leads"
)

LEADS_AT_STAGE = "FROM leads WHERE stage = 'Won'"

LARGE_ORDERS = "FROM customer_orders WHERE amount >= 500"

PROMISING_LEADS = "FROM leads WHERE lead_score IN ('Hot', 'Warm')"

PHONE_LIST = "SELECT id, name, phone FROM contacts WHERE phone IS NOT NULL"

ORDER_TIERS = f"SELECT id, amount, {tier('amount')} AS tier FROM customer_orders"

STAGE_SNAPSHOT = f"SELECT id, stage, {CLOCK} AS seen_at FROM leads"

CUSTOMER_TENURE = f"""
SELECT id, {CLOCK_DATE} AS seen_on, (seen_on - since)::INTEGER AS tenure_days FROM customers
"""

LAST_TOUCH_PER_CONTACT = """
SELECT * EXCLUDE (notes) FROM interactions
QUALIFY 1 = row_number() OVER (
    PARTITION BY contact_id ORDER BY received_at DESC NULLS FIRST, id DESC)
"""

ADDRESS_BOOK = "SELECT email, name FROM contacts ORDER BY email"

ORDERS_NEWEST_FIRST = (
    "FROM customer_orders ORDER BY created_at DESC NULLS FIRST, id DESC"
)

LARGEST_ORDERS = "FROM customer_orders ORDER BY amount DESC, id LIMIT 5"

LEADS_WITH_CONTACTS = """
SELECT l.id, contact_id, name, email FROM leads l JOIN contacts person ON person.id = contact_id
"""

CONTACTS_WITH_CUSTOMER_IDS = """
SELECT person.id AS contact_id, name, email, k.id AS customer_id
FROM contacts person LEFT JOIN customers k ON k.contact_id = person.id
"""

ORDERS_WITH_EMAILS = """
SELECT purchase.id, amount, email
FROM customer_orders purchase
JOIN customers k ON k.id = customer_id
JOIN contacts person ON person.id = contact_id
"""

CUSTOMER_ACTIVITY = """
SELECT contact_id, id AS customer_id, interaction_count, last_interaction_at
FROM customers LEFT JOIN (
    SELECT contact_id, count(*) AS interaction_count, max(received_at) AS last_interaction_at
    FROM interactions GROUP BY ALL
) USING (contact_id)
"""

ORDERS_BESIDE_MEAN = f"""
SELECT id, amount, (SELECT {_MEAN_AMOUNT} FROM customer_orders) AS avg_amount FROM customer_orders
"""

CUSTOMERS_WITH_ORDERS = (
    "FROM customers WHERE id IN (SELECT customer_id FROM customer_orders)"
)

CUSTOMERS_WITHOUT_ORDERS = """
FROM customers WHERE id NOT IN (SELECT customer_id FROM customer_orders)
"""

LEAD_CUSTOMER_FLAGS = """
SELECT leads.id, contact_id, customers.id IS NOT NULL AS is_customer
FROM leads LEFT JOIN customers USING (contact_id)
"""

LIFETIME_VALUES = """
SELECT k.id AS customer_id, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS lifetime_value
FROM customers k LEFT JOIN customer_orders purchase ON purchase.customer_id = k.id GROUP BY k.id
"""

LEADS_PER_CONTACT = """
SELECT id AS contact_id, (SELECT count(*) FROM leads l WHERE l.contact_id = person.id) AS lead_count
FROM contacts person
"""

LEADS_BESIDE_INTERACTIONS = """
WITH pursued AS (SELECT contact_id, count(*) AS lead_count FROM leads GROUP BY ALL),
    touched AS (SELECT contact_id, count(*) AS touches FROM interactions GROUP BY ALL)
SELECT contact_id, lead_count, coalesce(touches, 0) AS interaction_count
FROM pursued LEFT JOIN touched USING (contact_id)
"""

LEADS_BY_SCORE_AND_STAGE = """
SELECT lead_score, stage, count(*) AS lead_count FROM leads GROUP BY ALL
"""

INTERACTIONS_PER_CHANNEL = """
SELECT channel, count(*) AS interaction_count FROM interactions GROUP BY channel
"""

PHONES_PER_COMPANY = (
    "SELECT company, count(phone) AS phone_count FROM contacts GROUP BY company"
)

TOUCHED_CONTACT_IDS = "SELECT DISTINCT contact_id FROM interactions"

BUYER_TOTALS = """
SELECT customer_id, sum(amount)::DECIMAL(20, 2) AS total_amount FROM customer_orders GROUP BY ALL
"""

BUYER_TOTALS_BY_STATUS = """
SELECT customer_id, (sum(amount) FILTER (status = 'Paid'))::DECIMAL(20, 2) AS paid_total,
    (sum(amount) FILTER (status = 'Pending'))::DECIMAL(20, 2) AS pending_total,
    (sum(amount) FILTER (status = 'Refunded'))::DECIMAL(20, 2) AS refunded_total
FROM customer_orders GROUP BY ALL
"""

BUYER_NET_TOTALS = f"""
SELECT customer_id, {total_where("status <> 'Refunded'")}::DECIMAL(21, 2) AS net_total
FROM customer_orders GROUP BY ALL
"""

MEAN_ORDER_BY_STATUS = (
    f"SELECT status, {_MEAN_AMOUNT} FROM customer_orders GROUP BY status"
)

MEAN_ORDER = f"SELECT {_MEAN_AMOUNT} FROM customer_orders"

MEAN_ORDER_BY_BUYER = f"""
SELECT customer_id, {_MEAN_AMOUNT} FROM customer_orders GROUP BY customer_id
"""

CONTACTS_NEVER_WON = """
SELECT contact_id, count(*) AS lead_count
FROM leads GROUP BY contact_id HAVING count(*) FILTER (stage = 'Won') = 0
"""

BUYERS_IN_ARREARS = f"""
SELECT customer_id, pending_total FROM ({BUYER_TOTALS_BY_STATUS})
WHERE pending_total > coalesce(paid_total, 0)
"""

ABOVE_MEAN_COUNTS = """
SELECT status, count(*) AS order_count FROM customer_orders
WHERE amount::DECIMAL(38, 2) * (SELECT count(*) FROM customer_orders)
    > (SELECT sum(amount) FROM customer_orders)
GROUP BY status
"""

_ORDER_COUNTS_CTE = """
habits AS (SELECT customer_id, count(*) AS order_count FROM customer_orders GROUP BY ALL)
"""

BUYERS_BY_ORDER_COUNT = f"""
WITH {_ORDER_COUNTS_CTE} SELECT order_count, count(*) AS customer_count FROM habits GROUP BY order_count
"""

TIER_SIZES = f"""
WITH spending AS ({BUYER_TOTALS}),
    tiered AS (SELECT *, {tier("total_amount")} AS tier FROM spending)
SELECT tier, count(*) AS customer_count, sum(total_amount)::DECIMAL(20, 2) AS total_amount
FROM tiered GROUP BY tier
"""

FREQUENT_BUYERS = f"""
WITH {_ORDER_COUNTS_CTE} FROM habits WHERE order_count > (SELECT sum(order_count) / count(*) FROM habits)
"""
