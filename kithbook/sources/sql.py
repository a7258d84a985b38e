"""DuckDB reference query for dump row counts, used by the tests to verify the Spark code."""

from kithbook.functions.sql import union_all
from kithbook.schema import STORED_TABLES

STORED_ROW_COUNTS = union_all(
    f"SELECT '{table.name}' AS table_name, count(*) AS row_count FROM {table.name}"
    for table in STORED_TABLES
)
