"""DuckDB reference queries for the deterministic rows and values of each model's output."""

from kithbook.functions.sql import CHANNELS, CLOCK_DATE, total_where, utc_date

_JULY = "TIMESTAMPTZ '2024-07-01 00:00:00+00'"
_OCTOBER = "TIMESTAMPTZ '2024-10-01 00:00:00+00'"
_JANUARY = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"

LEAD_SPLITS = f"""
SELECT id AS lead_id,
    if(stage IN ('Won', 'Lost'), if(created_at >= {_JULY}, 'test', 'train'), 'open') AS split
FROM leads
"""

CHURN_LABELS = (
    "SELECT id AS customer_id, status = 'Churned' AS is_churned FROM customers"
)

QUARTERS_AROUND_CUTOFF = f"""
SELECT customer_id,
    {total_where(f"created_at >= {_JULY} AND created_at < {_OCTOBER}")} AS previous_total,
    {total_where(f"created_at >= {_OCTOBER} AND created_at < {_JANUARY}")} AS actual_total
FROM customer_orders GROUP BY customer_id HAVING min(created_at) < {_OCTOBER}
"""

NOTES_TO_PREDICT = f"""
SELECT id, if(channel IN {CHANNELS}, 'test', 'unlabelled') AS split, channel
FROM interactions WHERE notes <> '' AND (split = 'unlabelled' OR received_at >= {_JULY})
"""

BUYER_RFM_METRICS = f"""
SELECT customer_id, {CLOCK_DATE} - {utc_date("max(created_at)")} AS recency_days,
    count(*) AS order_count, {total_where("true")} AS order_total
FROM customer_orders WHERE created_at IS NOT NULL GROUP BY customer_id
"""

INTERACTIONS_TO_TAG = "SELECT id FROM interactions"
