"""Scoring, forecasting, recommendation and clustering models.

Each job trains on the full tables and publishes its result and ``quality.json`` to ``output/<job>``.
Where labels exist, the quality metrics are computed on held-out rows.
"""
