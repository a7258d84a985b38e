"""Operational reports on activity, leads and spending.

Child tables are aggregated to one row per parent before any join, so a catch-all contact with a
large share of the rows does not cause skew. Sorted reports use a high-cardinality column as the
last sort key, because Spark sorts all rows with equal keys in a single task.
"""
