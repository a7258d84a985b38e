"""Schema constraints as predicates and set operations, shared by quality checks and writes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithbook.operators.joins import lookup, union_all
from kithbook.operators.skew import salted_key
from kithbook.schema import Field, Table
from kithbook.sources.workspace import materialize


def is_disallowed(field: Field) -> Column:
    """Return whether the value is outside the allowed list. Matching is exact, and nulls pass."""
    return ~F.col(field.name).isin(*field.allowed)


def build_field_checks(field: Field) -> dict[str, Column]:
    """Return the violation conditions of the field's row-level rules, keyed by rule name."""
    checks = {}
    if field.required:
        checks[f"missing_{field.name}"] = F.col(field.name).isNull()
    if field.allowed:
        checks[f"bad_{field.name}"] = is_disallowed(field)
    if field.non_negative:
        checks[f"negative_{field.name}"] = F.col(field.name) < 0
    return checks


def build_table_checks(table: Table) -> dict[str, Column]:
    return {
        name: condition
        for field in table.fields
        for name, condition in build_field_checks(field).items()
    }


def find_violations(
    df: DataFrame, checks: Iterable[tuple[Column, Mapping[str, Column]]]
) -> DataFrame:
    """Run multiple checks in a single scan.

    Each check pairs a violation condition with the columns to report when it is true. A row that
    fails several checks is reported once per check.
    """
    violation_structs = []
    fails_any = F.lit(False)
    for condition, columns in checks:
        violation_structs.append(
            F.when(condition, F.struct(*(c.alias(name) for name, c in columns.items())))
        )
        fails_any |= condition
    return df.filter(fails_any).select(
        F.inline(F.array_compact(F.array(*violation_structs)))
    )


def find_duplicate_values(
    df: DataFrame, column: str, id_column: str = "id"
) -> DataFrame:
    """Return rows with a duplicate non-null value, adding its occurrence count as ``holders``."""
    duplicate_counts = (
        df.groupBy(column)
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    return lookup(df, duplicate_counts, salted_key(df, column, id_column))


def find_missing_parent_ids(
    df: DataFrame, foreign_key: str, parent_df: DataFrame
) -> DataFrame:
    """Return the distinct non-null foreign key values with no matching parent id.

    The result is usually small. Materializing it gives Spark size statistics, so it can find the
    matching rows without shuffling the child table.
    """
    ids = df.select(F.col(foreign_key).alias("id")).dropna().distinct()
    return materialize(ids.join(parent_df, "id", "left_anti").toDF(foreign_key))


def find_orphans(
    df: DataFrame, foreign_key: str, parent_df: DataFrame, id_column: str = "id"
) -> DataFrame:
    """Return rows whose non-null foreign key has no matching parent id."""
    missing_ids = find_missing_parent_ids(df, foreign_key, parent_df)
    return lookup(df, missing_ids, salted_key(df, foreign_key, id_column), "left_semi")


def violations(
    table: Table,
    new_df: DataFrame,
    stored_df: DataFrame,
    parent_dfs: Mapping[str, DataFrame],
    check_overrides: Mapping[str, Column],
) -> DataFrame:
    """Return the violations that inserting ``new_df`` would cause: ``rule``, ``row_id``, ``value``.

    ``parent_dfs`` holds the tables referenced by foreign keys, keyed by name. ``check_overrides``
    holds violation conditions that add to the declared checks or replace those of the same name.
    """

    def build_violation_columns(rule: str, field: Field) -> dict[str, Column]:
        value = F.col(field.name).cast("string")
        return {"rule": F.lit(rule), "row_id": F.col("id"), "value": value}

    def format_violations(df: DataFrame, rule: str, field: Field) -> DataFrame:
        return df.select(
            *(
                column.alias(name)
                for name, column in build_violation_columns(rule, field).items()
            )
        )

    row_checks = [
        (condition, build_violation_columns(rule, field))
        for field in table.fields
        for rule, condition in build_field_checks(field).items()
        if rule not in check_overrides
    ]
    row_checks += [
        (condition, build_violation_columns(rule, table.fields[0]))
        for rule, condition in check_overrides.items()
    ]
    violation_dfs = [find_violations(new_df, row_checks)]
    combined_df = new_df.withColumn("is_new", F.lit(True)).unionByName(
        stored_df, allowMissingColumns=True
    )
    for field in table.fields:
        if field.unique:
            duplicates = find_duplicate_values(combined_df, field.name).filter("is_new")
            violation_dfs.append(
                format_violations(duplicates, f"repeated_{field.name}", field)
            )
        if field.parent:
            orphans = find_orphans(new_df, field.name, parent_dfs[field.parent.name])
            violation_dfs.append(
                format_violations(orphans, f"unknown_{field.name}", field)
            )
    return union_all(violation_dfs)
