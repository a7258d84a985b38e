"""Bulk writes: each applies a feed to a stored table and publishes the new version.

A write named ``x`` leaves its input unchanged and publishes the folder ``output/x``, which contains
the full new table and a ``quarantine`` of rejected rows with their reasons. Writes are idempotent:
a rerun with the same output finds that folder and does not reapply the feed.
"""
