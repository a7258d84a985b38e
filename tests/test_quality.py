import pytest
from pyspark.sql import functions as F

from kithbook.quality import audit, checks, profile, repair, sql
from kithbook.schema import ORDERS, STORED_TABLES
from kithbook.sources.publishing import read_output
from kithbook.sources.tables import SchemaMismatch, read_table
from tests.support import collect_row_counts, collect_rows

STATED_IN_SQL = {
    profile.table_scan: sql.COLUMN_PROFILES,
    checks.check_not_null: sql.MISSING_VALUES,
    checks.check_primary_key: sql.PRIMARY_KEY_VIOLATIONS,
    checks.check_unique: sql.UNIQUENESS_VIOLATIONS,
    checks.check_foreign_key: sql.ORPHANS,
    checks.check_allowed_values: sql.DISALLOWED_VALUES,
    checks.check_order_amounts: sql.INVALID_AMOUNTS,
    checks.check_non_negative: sql.NEGATIVE_AMOUNTS,
    checks.check_money_range: sql.OVERSIZED_AMOUNTS,
    audit.audit_new_constraint: sql.CHANNEL_RULE_VIOLATIONS,
    repair.set_aside_orphans: sql.ROWS_WITHOUT_A_CONTACT,
}


@pytest.mark.parametrize("query", STATED_IN_SQL)
def test_matches_sql(comparisons, query):
    comparisons[query].result()


def test_detects_null_and_duplicate_primary_keys_in_stored_tables(spark, tables):
    source = tables(contacts=[{"id": 1}], leads=[{"id": n} for n in (1, 2, 2, 2, None)])
    violations_df = checks.check_primary_key(spark, source)
    assert set(collect_rows(violations_df)) == {("leads", 2, 3), ("leads", None, 1)}


def test_stored_tables_can_be_checked_for_missing_values(spark, tables):
    source = tables(contacts=[{"name": None, "email": None}, {"name": ""}])
    violations_df = checks.check_not_null(spark, source, STORED_TABLES)
    assert set(collect_rows(violations_df)) == {
        ("contacts", "name", 1),
        ("contacts", "email", 1),
    }


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda df: df.drop("status"), "status is missing"),
        (lambda df: df.withColumn("amount", F.lit(1.5)), "amount is double"),
    ],
)
def test_rejects_table_with_schema_mismatch(spark, awkward, output, damage, complaint):
    damage(read_table(spark, awkward, ORDERS)).write.parquet(
        f"{output}/customer_orders.parquet"
    )
    with pytest.raises(SchemaMismatch, match=complaint):
        profile.table_scan(spark, [awkward, output])


def test_constraint_is_accepted_only_if_no_row_evaluates_to_false(
    spark, tables, output
):
    source = tables(customer_orders=[{"amount": "0.00"}, {"description": "Audit"}])
    rules = [
        audit.Rule("not_free", "amount > 0", "amount"),
        audit.allowed_values_rule(
            "known_service", "description", ["Audit", "Owner's kit"]
        ),
    ]
    violations_df = audit.audit_new_constraint(spark, source, output, ORDERS, rules)
    assert collect_rows(violations_df) == [("customer_orders", "not_free", 1, "0.00")]
    rule_results_df = read_output(spark, f"{output}/audit_new_constraint", "verdicts")
    assert collect_rows(rule_results_df) == [
        ("not_free", 1, False),
        ("known_service", 0, True),
    ]


def test_quarantines_all_orphans_without_data_loss(spark, awkward, output):
    repair.set_aside_orphans(spark, awkward, output)
    repaired_dir = f"{output}/set_aside_orphans"
    for table in STORED_TABLES[1:]:
        valid_rows = collect_row_counts(read_table(spark, repaired_dir, table))
        orphan_rows = collect_row_counts(
            read_output(spark, repaired_dir, f"orphaned_{table.name}")
        )
        assert orphan_rows
        assert valid_rows + orphan_rows == collect_row_counts(
            read_table(spark, awkward, table)
        )
    assert repair.set_aside_orphans(spark, [awkward, repaired_dir]).isEmpty()


def test_reports_negative_amount_even_when_out_of_range(spark, tables):
    raw_amounts = ["-250000000", " -0.005", "-0.004", "-0", "250000000", "-x"]
    source = tables(order_imports=[{"amount": amount} for amount in raw_amounts])
    violations = collect_rows(checks.check_non_negative(spark, source), "value")
    assert sorted(violations) == [(" -0.005",), ("-250000000",)]
