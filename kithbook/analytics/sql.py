"""DuckDB reference queries for the exact analyses. Tests compare the Spark results against these."""

from kithbook.functions.sql import (
    CHANNELS,
    CLOCK_DATE,
    STAGES,
    fold_case,
    mean_rounded_to_cents,
    tier,
    total_where,
    utc_date,
    utc_month,
)
from kithbook.writes.sql import VALID_CONTACT_LINES, UPDATED_ORDERS

_ORDERS_WITH_CONTACT_IDS = """
(SELECT o.*, contact_id FROM customer_orders o JOIN customers k ON k.id = customer_id)
"""

_STATUS_TOTALS = f"""
{total_where("status = 'Paid'")} AS paid_total,
{total_where("status = 'Pending'")} AS pending_total,
{total_where("status = 'Refunded'")} AS refunded_total
"""

LIFECYCLE_FUNNEL = f"""
SELECT {utc_month("created_at")} AS cohort_month, count(*) AS contact_count,
    count(*) FILTER (id IN (SELECT contact_id FROM interactions)) AS reached_count,
    count(*) FILTER (id IN (SELECT contact_id FROM leads)) AS lead_count,
    count(*) FILTER (id IN (SELECT contact_id FROM leads WHERE stage = 'Won')) AS won_count,
    count(*) FILTER (id IN (SELECT contact_id FROM customers)) AS customer_count,
    count(*) FILTER (id IN (SELECT contact_id FROM {_ORDERS_WITH_CONTACT_IDS} WHERE status = 'Paid'))
        AS paying_count
FROM contacts GROUP BY cohort_month
"""

COMPANY_ROLLUP = f"""
WITH facts (contact_id, kind, amount, received_at) AS (
    SELECT id, 'contact', NULL, NULL FROM contacts
    UNION ALL SELECT contact_id, 'lead', NULL, NULL FROM leads
        WHERE stage IN ('New', 'Contacted', 'Qualified')
    UNION ALL SELECT contact_id, 'customer', NULL, NULL FROM customers
    UNION ALL SELECT contact_id, 'interaction', NULL, received_at FROM interactions
    UNION ALL SELECT contact_id, 'payment', amount, NULL FROM {_ORDERS_WITH_CONTACT_IDS} WHERE status = 'Paid'
)
SELECT {fold_case("company")} AS company_key,
    count(*) FILTER (kind = 'contact') AS contact_count,
    count(*) FILTER (kind = 'lead') AS open_lead_count,
    count(*) FILTER (kind = 'customer') AS customer_count,
    count(*) FILTER (kind = 'interaction') AS interaction_count,
    {total_where("kind = 'payment'")} AS paid_total, max(received_at) AS last_interaction_at
FROM facts JOIN contacts ON id = contact_id WHERE company_key IS NOT NULL GROUP BY company_key
"""

WON_LEAD_RECONCILIATION = """
WITH winners AS (SELECT contact_id FROM leads WHERE stage = 'Won'), one_sided AS (
    SELECT DISTINCT contact_id, 'not_promoted' AS finding, NULL::BIGINT AS customer_id
    FROM winners ANTI JOIN customers USING (contact_id)
    UNION ALL
    SELECT contact_id, 'no_won_lead', id FROM customers ANTI JOIN winners USING (contact_id)
)
SELECT contact_id, finding, customer_id, count(id) AS lead_count,
    count(*) FILTER (stage = 'Won') AS won_count
FROM one_sided LEFT JOIN leads USING (contact_id) GROUP BY ALL
"""

LEAD_SOURCE_CONVERSION = f"""
SELECT ['detail', 'source', NULL, 'total'][grouping(source_key, lead_score) + 1] AS grain,
    source_key, lead_score, count(*) AS lead_count,
    count(*) FILTER (stage = 'Won') AS won_count, count(*) FILTER (stage = 'Lost') AS lost_count,
    count(*) FILTER (stage NOT IN ('Won', 'Lost')) AS open_count,
    won_count / nullif(won_count + lost_count, 0) AS win_rate
FROM (SELECT *, coalesce({fold_case("source")}, 'unknown') AS source_key FROM leads)
GROUP BY ROLLUP (source_key, lead_score)
"""

LEADS_SILENT_SINCE_CREATION = """
SELECT l.id AS lead_id, name, lead_score, stage, l.created_at,
    (SELECT max(received_at) FROM interactions i WHERE i.contact_id = person.id)
        AS last_interaction_at
FROM leads l JOIN contacts person ON person.id = l.contact_id
WHERE l.created_at IS NOT NULL AND NOT EXISTS (
    FROM interactions i WHERE i.contact_id = person.id AND received_at >= l.created_at)
"""

LEAD_FIRST_RESPONSE = """
SELECT l.id AS lead_id, l.contact_id, lead_score, i.id AS interaction_id, channel,
    (epoch_us(received_at) - epoch_us(created_at)) // 1000000 AS wait_seconds
FROM leads l ASOF LEFT JOIN (
    FROM interactions WHERE received_at IS NOT NULL
    QUALIFY id = min(id) OVER (PARTITION BY contact_id, received_at)
) i ON i.contact_id = l.contact_id AND created_at <= received_at
"""

STAGE_TRANSITIONS = f"""
SELECT from_stage, stage AS to_stage, count(*) AS move_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_stage) AS share,
    avg(micros) FILTER (micros >= 0) / 3600e6 AS mean_hours
FROM (
    SELECT stage, lag(stage) OVER moves AS from_stage,
        epoch_us(moved_at) - epoch_us(lag(moved_at) OVER moves) AS micros
    FROM (SELECT DISTINCT * FROM stage_moves WHERE contact_id IS NOT NULL AND stage IN {STAGES})
    WINDOW moves AS (PARTITION BY contact_id ORDER BY move_id)
)
WHERE from_stage IS NOT NULL GROUP BY from_stage, stage
"""

CONTACT_TIMELINE = f"""
WITH history (contact_id, rank, kind, row_id, event_at, detail) AS (
    SELECT id, 1, 'contact', id, created_at, NULL FROM contacts
    UNION ALL SELECT contact_id, 2, 'lead', id, created_at, stage FROM leads
    UNION ALL SELECT contact_id, 3, 'customer', id, created_at, status FROM customers
    UNION ALL SELECT contact_id, 4, 'order', id, created_at, status FROM {_ORDERS_WITH_CONTACT_IDS}
    UNION ALL SELECT contact_id, 5, 'interaction', id, received_at, channel FROM interactions
)
SELECT contact_id,
    row_number() OVER (PARTITION BY contact_id ORDER BY event_at NULLS LAST, rank, row_id)
        AS event_number,
    kind, row_id, event_at, detail
FROM history WHERE contact_id IN (SELECT id FROM contacts)
"""

INTERACTION_SESSIONS = """
WITH pauses AS (
    SELECT *, epoch_us(received_at) - lag(epoch_us(received_at)) OVER log AS pause
    FROM interactions WHERE received_at IS NOT NULL
    WINDOW log AS (PARTITION BY contact_id ORDER BY received_at, id)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER log AS session
    FROM pauses WINDOW log AS (PARTITION BY contact_id ORDER BY received_at, id)
)
SELECT contact_id, min(received_at) AS started_at, max(received_at) AS ended_at,
    count(*) AS interaction_count, count(DISTINCT channel) AS channel_count,
    first(channel ORDER BY received_at, id) AS first_channel
FROM numbered GROUP BY contact_id, session
"""

CONTACT_CHANGE_HISTORY = f"""
WITH versions AS (
    SELECT line_id, batch_id, email, company, phone FROM ({VALID_CONTACT_LINES})
    UNION ALL SELECT NULL, NULL, email, company, phone FROM contacts
)
SELECT line_id, batch_id, email,
    if(row_number() OVER replay = 1, 'insert', 'update') AS change_kind,
    lag(company) OVER replay AS old_company, company AS new_company,
    lag(phone) OVER replay AS old_phone, phone AS new_phone
FROM versions WINDOW replay AS (PARTITION BY email ORDER BY batch_id NULLS FIRST)
QUALIFY line_id IS NOT NULL AND (change_kind = 'insert'
    OR old_company IS DISTINCT FROM company OR old_phone IS DISTINCT FROM phone)
"""

MONTHLY_REVENUE = f"""
WITH months AS (
    SELECT {utc_month("created_at")} AS order_month, count(*) AS order_count,
        count(DISTINCT customer_id) AS buyer_count, {_STATUS_TOTALS}
    FROM customer_orders GROUP BY order_month
)
SELECT this.*, (this.paid_total - earlier.paid_total)::DECIMAL(20, 2) AS paid_change
FROM months this LEFT JOIN months earlier
    ON earlier.order_month + INTERVAL 1 MONTH = this.order_month
"""

PENDING_ORDER_AGING = f"""
SELECT customer_id, count(*) AS pending_count, {total_where("true")} AS pending_total,
    {total_where("age <= 30")} AS days_to_30,
    {total_where("age BETWEEN 31 AND 90")} AS days_31_to_90,
    {total_where("age > 90")} AS days_over_90, {total_where("age IS NULL")} AS undated,
    max(age)::INTEGER AS oldest_days
FROM (SELECT *, {CLOCK_DATE} - {utc_date("created_at")} AS age FROM customer_orders)
WHERE status = 'Pending' GROUP BY customer_id
"""

CUSTOMER_STATEMENT = f"""
SELECT id AS order_id, customer_id, row_number() OVER so_far AS order_number, created_at, amount,
    status, (sum(amount) OVER so_far)::DECIMAL(20, 2) AS running_total,
    (sum(if(status = 'Paid', amount, 0)) OVER so_far)::DECIMAL(20, 2) AS running_paid,
    {tier("running_total")} AS tier
FROM customer_orders WINDOW so_far AS (PARTITION BY customer_id ORDER BY created_at NULLS LAST, id)
"""

ORDER_LAST_TOUCH = """
SELECT order_id, customer_id, amount, touch.id AS interaction_id, touch.channel,
    touch.received_at AS touched_at
FROM (
    SELECT o.id AS order_id, customer_id, amount,
        if(epoch_us(o.created_at) - epoch_us(received_at) <= 720 * 3600000000, i, NULL) AS touch
    FROM customer_orders o LEFT JOIN customers k ON k.id = customer_id
    ASOF LEFT JOIN (
        SELECT * EXCLUDE (notes) FROM interactions WHERE received_at IS NOT NULL
        QUALIFY id = max(id) OVER (PARTITION BY contact_id, received_at)
    ) i ON i.contact_id = k.contact_id AND o.created_at >= received_at
)
"""

CUSTOMER_COHORT_RETENTION = f"""
WITH members AS (
    SELECT id AS customer_id, date_trunc('month', since)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM customers
)
SELECT cohort_month,
    date_diff('month', cohort_month, {utc_month("created_at")})::INTEGER AS month_offset,
    cohort_size, count(DISTINCT customer_id) AS buyer_count,
    {total_where("true")} AS order_total, buyer_count / cohort_size AS retention
FROM members JOIN customer_orders USING (customer_id)
WHERE month_offset >= 0 GROUP BY cohort_month, month_offset, cohort_size
"""

_QUINTILE_SCORE = (
    "(1 + 5 * (rank() OVER (ORDER BY {}) - 1) // count(*) OVER ())::INTEGER"
)

CUSTOMER_RFM_SCORES = f"""
SELECT *, {_QUINTILE_SCORE.format("last_paid_at")} AS recency_score,
    {_QUINTILE_SCORE.format("paid_count")} AS frequency_score, {_QUINTILE_SCORE.format("paid_total")} AS money_score
FROM (
    SELECT customer_id, max(created_at) AS last_paid_at, count(*) AS paid_count,
        {total_where("true")} AS paid_total
    FROM customer_orders WHERE status = 'Paid' AND created_at IS NOT NULL GROUP BY customer_id
)
"""

REBUILT_CUSTOMER_TOTALS = f"""
SELECT customer_id, {_STATUS_TOTALS},
    (paid_total - {total_where("old_status = 'Paid'")})::DECIMAL(20, 2) AS paid_change,
    count(*) FILTER (status <> old_status) AS changed_orders
FROM ({UPDATED_ORDERS}) JOIN (SELECT id, status AS old_status FROM customer_orders) USING (id)
GROUP BY customer_id
"""

ORDER_CHANNEL_CREDIT = f"""
WITH counted AS (
    SELECT o.id AS order_id, amount, channel, count(*) AS touch_count,
        sum(count(*)) OVER (PARTITION BY o.id) AS all_touches,
        sum(count(*)) OVER (PARTITION BY o.id ORDER BY list_position(list_value{CHANNELS}, channel))
            AS up_to
    FROM {_ORDERS_WITH_CONTACT_IDS} o JOIN interactions i USING (contact_id)
    WHERE channel IN {CHANNELS}
        AND epoch_us(created_at) - epoch_us(received_at) BETWEEN 0 AND 720 * 3600000000
    GROUP BY o.id, amount, channel
)
SELECT order_id, channel, touch_count,
    ({mean_rounded_to_cents("amount * up_to", "all_touches")}
        - {mean_rounded_to_cents("amount * (up_to - touch_count)", "all_touches")})::DECIMAL(10, 2)
        AS credited_amount
FROM counted
"""

REVENUE_BRIDGE = f"""
WITH paid AS (
    SELECT customer_id, date_trunc('quarter', {utc_date("created_at")})::DATE AS quarter,
        sum(amount) AS now, quarter = min(quarter) OVER (PARTITION BY customer_id) AS is_first
    FROM customer_orders WHERE status = 'Paid' AND created_at IS NOT NULL
    GROUP BY customer_id, quarter
), carried AS (
    SELECT customer_id, (quarter + INTERVAL 3 MONTH)::DATE AS quarter, now AS earlier FROM paid
)
SELECT quarter,
    CASE
        WHEN is_first THEN 'new'
        WHEN earlier IS NULL THEN 'returning'
        WHEN now IS NULL THEN 'lapsed'
        WHEN now = earlier THEN 'flat'
        ELSE if(now < earlier, 'shrunk', 'grown')
    END AS cause,
    count(*) AS customer_count,
    sum(coalesce(now, 0) - coalesce(earlier, 0))::DECIMAL(20, 2) AS paid_change
FROM paid FULL JOIN carried USING (customer_id, quarter)
WHERE quarter < {CLOCK_DATE} GROUP BY ALL
"""

REVENUE_CONCENTRATION = f"""
SELECT customer_id, paid_total, rank, so_far / total AS share_so_far,
    CASE
        WHEN so_far - paid_total < 0.8 * total THEN 'A'
        WHEN so_far - paid_total < 0.95 * total THEN 'B'
        ELSE 'C'
    END AS class
FROM (
    SELECT *, row_number() OVER ranking AS rank, sum(paid_total) OVER ranking AS so_far,
        sum(paid_total) OVER () AS total
    FROM (SELECT customer_id, {_STATUS_TOTALS} FROM customer_orders GROUP BY customer_id)
    WHERE paid_total > 0 WINDOW ranking AS (ORDER BY paid_total DESC, customer_id)
)
"""

LEAD_CLOSING_CURVE = f"""
WITH aged AS (
    SELECT lead_score, stage,
        (if(stage IN ('Won', 'Lost'), {utc_date("updated_at")}, {CLOCK_DATE})
            - {utc_date("created_at")})::INTEGER AS age_days
    FROM leads WHERE age_days >= 0
), days AS (
    SELECT lead_score, age_days,
        (SELECT count(*) FROM aged other
         WHERE other.lead_score = aged.lead_score AND other.age_days >= aged.age_days)
            AS watched_count,
        count(*) FILTER (stage = 'Won') AS won_count, count(*) FILTER (stage = 'Lost') AS lost_count
    FROM aged GROUP BY lead_score, age_days
), weighted AS (
    SELECT *, coalesce(product(1 - (won_count + lost_count) / watched_count) OVER (
        PARTITION BY lead_score ORDER BY age_days ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 1) / watched_count AS weight
    FROM days
)
SELECT * EXCLUDE (weight), sum(weight * won_count) OVER so_far AS won_share,
    sum(weight * lost_count) OVER so_far AS lost_share
FROM weighted WINDOW so_far AS (PARTITION BY lead_score ORDER BY age_days)
"""
