"""Small, single-purpose extracts: lists, counts and totals.

Together they show a scalable implementation of every SQL idiom used in the reports. When migrating
a query to PySpark, start by comparing an extract with its SQL equivalent in ``sql.py``.
"""
