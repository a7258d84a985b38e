from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kithbook.schema import CONTACTS, LEADS, ORDERS
from kithbook.sources.publishing import (
    OutputConflict,
    publish,
    read_output,
    resolve_published_source,
)
from kithbook.sources.tables import (
    SchemaMismatch,
    create_views,
    read_table,
    verify_tables,
)
from tests.support import file_contents, collect_rows, write_rows


def test_later_source_overrides_only_tables_it_contains(spark, tables, tmp_path):
    base = tables(contacts=[{"name": "Old"}], leads=[{"source": "Fair"}])
    write_rows(tmp_path / "contacts.parquet", "contacts", [{"name": "New"}])
    assert collect_rows(read_table(spark, [base, tmp_path], CONTACTS), "name") == [
        ("New",)
    ]
    assert collect_rows(read_table(spark, [base, tmp_path], LEADS), "source") == [
        ("Fair",)
    ]


def test_step_outputs_resolve_in_publish_order(spark, tables, output):
    base = tables()
    with pytest.raises(FileNotFoundError):
        resolve_published_source(spark, base, output)
    for step in ("merge", "cluster"):
        publish(spark, f"{output}/{step}", lambda staging: None, {})
    assert resolve_published_source(spark, base, output) == [
        base,
        f"{output}/merge",
        f"{output}/cluster",
    ]


def test_tables_can_be_queried_in_sql(spark, tables):
    create_views(spark, tables(contacts=[{"name": "Kim"}], leads=[{"stage": "Won"}]))
    result_df = spark.sql(
        "SELECT name, stage FROM contacts JOIN leads ON contact_id = contacts.id"
    )
    assert collect_rows(result_df) == [("Kim", "Won")]


def test_publish_is_idempotent_and_cleans_up_intermediate_tables(spark, output):
    intermediate_paths = []

    def build(staging):
        materialized_df = staging.materialize(spark.range(3))
        intermediate_paths.append(
            Path(materialized_df.inputFiles()[0].removeprefix("file:"))
        )
        assert intermediate_paths[-1].exists()
        staging.write("numbers", materialized_df)

    for _ in range(2):
        publish(spark, output, build, {"day": 1})
    assert read_output(spark, output, "numbers").count() == 3
    assert [path.exists() for path in intermediate_paths] == [False]


def test_publish_does_not_overwrite_unmanaged_directory(spark, tables):
    unmanaged_dir = tables(contacts=[{}])
    original_contents = file_contents(unmanaged_dir)
    with pytest.raises(OutputConflict, match="is not published output"):
        publish(
            spark,
            unmanaged_dir,
            lambda staging: staging.write("contacts", spark.range(1)),
            {},
        )
    assert file_contents(unmanaged_dir) == original_contents


@pytest.mark.parametrize(
    "column", ["customer_id", "description", "amount", "created_at"]
)
def test_schema_is_validated_for_every_file(spark, awkward, tmp_path, column):
    orders = pq.read_table(f"{awkward}/{ORDERS.name}.parquet")
    table_dir = tmp_path / f"{ORDERS.name}.parquet"
    table_dir.mkdir()
    for name in "abc":
        pq.write_table(orders, table_dir / f"{name}.parquet")
    verify_tables(spark, tmp_path, ORDERS)
    pq.write_table(orders.drop_columns(column), table_dir / "b.parquet")
    with pytest.raises(SchemaMismatch, match=f"{column} is missing in .*b.parquet"):
        verify_tables(spark, tmp_path, ORDERS)
    wrong_type_orders = orders.drop_columns(column).append_column(
        column, [[True] * len(orders)]
    )
    pq.write_table(wrong_type_orders, table_dir / "b.parquet")
    with pytest.raises(SchemaMismatch, match="different types"):
        verify_tables(spark, tmp_path, ORDERS)
