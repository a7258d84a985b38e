from pathlib import Path

import pytest

from kithbook.schema import CONTACTS, STORED_TABLES
from kithbook.sources.dumps import export_dumps, import_dumps
from kithbook.sources.records import read_records
from kithbook.sources.sql import STORED_ROW_COUNTS
from kithbook.sources.tables import read_table
from kithbook.sources.workspace import ScratchSpace
from tests.support import (
    assert_matches_sql,
    at,
    collect_row_counts,
    collect_rows,
    settings,
)


def test_csv_round_trip_preserves_tables(spark, any_tables, output):
    export_counts_df = export_dumps(spark, any_tables, output)
    import_counts_df = import_dumps(spark, f"{output}/export_dumps", output)
    for counts_df in (export_counts_df, import_counts_df):
        assert_matches_sql(counts_df, STORED_ROW_COUNTS, any_tables)
    for table in STORED_TABLES:
        original = collect_row_counts(read_table(spark, any_tables, table))
        assert (
            collect_row_counts(read_table(spark, f"{output}/import_dumps", table))
            == original
        )


@pytest.fixture
def dumps(tmp_path):
    """Return a function that writes a contacts CSV dump and empty dumps for the other tables."""

    def write_dumps(*lines, header=CONTACTS.columns):
        for table in STORED_TABLES:
            Path(tmp_path, f"{table.name}.csv").write_text(
                ",".join(table.columns) + "\n"
            )
        Path(tmp_path, "contacts.csv").write_text(
            "\n".join([",".join(header), *lines, ""])
        )
        return str(tmp_path)

    return write_dumps


def test_import_preserves_database_dump_values(spark, dumps, output):
    # Synthetic contact record.
    line = '7,"Kim ""K"" Lee,\nJr", k@x ,"",,2024-11-17 15:48:38.491+07,2024-11-18 00:00:00+05:30'
    timestamps = at("2024-11-17T08:48:38.491"), at("2024-11-17T18:30")
    import_dumps(spark, dumps(line), output)
    contacts_df = read_table(spark, f"{output}/import_dumps", CONTACTS)
    assert collect_rows(contacts_df) == [
        (7, 'Kim "K" Lee,\nJr', " k@x ", "", None, *timestamps)
    ]


def test_import_fails_on_unparseable_value(spark, dumps, output):
    with pytest.raises(Exception, match="contacts.created_at cannot hold: soon"):
        import_dumps(spark, dumps("7,Kim,k@x,,,soon,"), output)
    assert not Path(output, "import_dumps").exists()


def test_import_fails_on_column_order_mismatch(spark, dumps):
    swapped_columns = ["id", "email", "name", *CONTACTS.columns[3:]]
    with pytest.raises(Exception, match="header does not conform"):
        import_dumps(spark, dumps("7,k@x,Kim,,,,", header=swapped_columns))


def test_multiline_csv_is_split_across_partitions(spark, as_if_large, dumps, output):
    # Synthetic names with embedded lines that look like separate CSV records.
    names = {
        n: f'"{n}' + '\n9,Fake,f@x,,,,\n\n""' * (n % 4 * n // 9) for n in range(200)
    }
    escaped_names = {n: name.replace('"', '""') for n, name in names.items()}
    dump_dir = dumps(*(f'{n},"{name}",{n}@x,,,,' for n, name in escaped_names.items()))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}), ScratchSpace(
        spark
    ) as scratch:
        records_df = read_records(spark, f"{dump_dir}/contacts.csv", scratch)
        assert len(set(collect_rows(records_df.selectExpr("spark_partition_id()")))) > 1
        import_dumps(spark, dump_dir, output)
    contacts_df = read_table(spark, f"{output}/import_dumps", CONTACTS)
    assert sorted(collect_rows(contacts_df, "id", "name")) == list(names.items())
