"""Validate new or modified constraints against stored rows before enforcing them."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.quality.rules import find_violations
from kithbook.schema import CHANNELS, INTERACTIONS, Table
from kithbook.sources.publishing import Draft, read_output, run_step
from kithbook.sources.tables import Source, read_table


@dataclass(frozen=True)
class Rule:
    """A named row-level SQL condition and the column to report for rows that violate it."""

    name: str
    condition: str
    shown_column: str


def allowed_values_rule(name: str, column: str, values: Sequence[str]) -> Rule:
    """Build a rule that restricts a column to the given values."""
    escaped = (re.sub(r"['\\]", r"\\\g<0>", value) for value in values)
    in_list = ", ".join(f"'{value}'" for value in escaped)
    return Rule(name, f"{column} IN ({in_list})", column)


CHANNEL_RULES = (
    allowed_values_rule("channel_check", "channel", CHANNELS),
    allowed_values_rule(
        "channel_check_no_meeting", "channel", [c for c in CHANNELS if c != "Meeting"]
    ),
)


def breaches(df: DataFrame, table: Table, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule violation. As in a SQL CHECK constraint, a null result passes."""
    checks = [
        (
            ~F.expr(rule.condition),
            {
                "table_name": F.lit(table.name),
                "rule": F.lit(rule.name),
                "row_id": F.col(table.key),
                "value": F.col(rule.shown_column).cast("string"),
            },
        )
        for rule in rules
    ]
    return find_violations(df, checks)


def verdicts(violations: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each rule's violation count and whether the rule can be enforced."""
    rule_counts = [
        F.struct(
            F.lit(rule.name).alias("rule"),
            F.count_if(F.col("rule") == rule.name).alias("breach_count"),
        )
        for rule in rules
    ]
    return (
        violations.agg(F.array(*rule_counts).alias("tallies"))
        .select(F.inline("tallies"))
        .withColumn("accepted", F.col("breach_count") == 0)
    )


def audit_new_constraint(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    table: Table = INTERACTIONS,
    rules: Sequence[Rule] = CHANNEL_RULES,
) -> DataFrame:
    """Evaluate the rules, publish ``breaches`` and ``verdicts``, and return ``breaches``."""

    def build(staging: Draft) -> None:
        violations = staging.write(
            "breaches", breaches(read_table(spark, source, table), table, rules)
        )
        staging.write("verdicts", verdicts(violations, rules))

    folder = run_step(
        spark, "audit_new_constraint", source, output, [table], build, rules=rules
    )
    return read_output(spark, folder, "breaches")
