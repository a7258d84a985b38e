"""Helpers for building small test tables and comparing Spark results with reference SQL."""

import math
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from kithbook.schema import ALL_TABLES, TIMESTAMP, MONEY

TABLES = {table.name: table for table in ALL_TABLES}

# Force small test inputs through the large-input code paths: split windows and shuffle joins.
LARGE_INPUT_CONF = {
    "spark.kithbook.minRowsToSplit": "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def at(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def _fill_row_defaults(table, row_number, row):
    """Fill missing fields with defaults and parse timestamp and money strings."""
    defaults = {
        table.key: row_number,
        "batch_id": row_number,
        "name": f"Person {row_number}",
        "email": f"person{row_number}@example.com",
        "contact_id": 1,
        "customer_id": 1,
        "lead_score": "Warm",
        "stage": "New",
        "status": "Active" if table.name == "customers" else "Paid",
        "amount": "10.00",
        "payload": "{}",
        "arrived_at": "2024-12-01",
    }
    values = defaults | row
    for field in table.fields:
        if isinstance(values.get(field.name), str):
            convert = {TIMESTAMP: at, MONEY: Decimal}.get(field.data_type, str)
            values[field.name] = convert(values[field.name])
    return values


def write_rows(path, table_name, rows):
    table = TABLES[table_name]
    records = [
        _fill_row_defaults(table, row_number, row)
        for row_number, row in enumerate(rows, 1)
    ]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(table.struct)), path)


def write_tables(directory, **rows):
    assert set(rows) <= set(TABLES)
    for name in TABLES:
        write_rows(Path(directory) / f"{name}.parquet", name, rows.get(name, []))
    return str(directory)


def collect_rows(df, *columns):
    """Collect DataFrame rows as tuples, preserving their order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_row_counts(df, *columns):
    return Counter(collect_rows(df, *columns))


def run_sql(statement, directory):
    """Run a DuckDB query over the tables in a directory and return its column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(directory).glob("*.parquet"):
            if path.stem not in statement:
                continue
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def _sort_key(row):
    def to_sortable(value):
        return (value is None, round(value, 6) if isinstance(value, float) else value)

    return [to_sortable(value) for value in row]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected and type(actual) is type(expected)


def assert_matches_sql(df, statement, directory):
    """Assert that a DataFrame has the same columns and rows as a SQL result, ignoring row order."""
    columns, expected = run_sql(statement, directory)
    assert df.columns == columns
    actual = collect_rows(df)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def file_contents(directory):
    """Map each file under a directory to its bytes, so tests can check that nothing changed."""
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def executed_plan(df):
    """Execute the DataFrame and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, changes):
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
