"""Column defaults and constraints that migrations have added to a table's declared schema.

They are stored in the metadata of the table's id column, which Parquet persists and every rewrite
preserves, so later writes can read them directly from the target table.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from kithbook.schema import Field, Table
from kithbook.writes.verdicts import Validator, judge

_METADATA_KEY = "kithbook.amendments"


@dataclass(frozen=True)
class SchemaChanges:
    """Added ``columns``, ``rules`` as named SQL conditions, and the applied ``migrations``.

    A rule with the same name as a declared check, such as ``bad_status``, overrides that check.
    """

    columns: dict[str, dict] = field(default_factory=dict)
    rules: dict[str, str] = field(default_factory=dict)
    migrations: list[str] = field(default_factory=list)

    @classmethod
    def of(cls, df: DataFrame) -> SchemaChanges:
        return cls(**json.loads(df.schema["id"].metadata.get(_METADATA_KEY, "{}")))

    def attach_to(self, df: DataFrame) -> DataFrame:
        return df.withMetadata("id", {_METADATA_KEY: json.dumps(asdict(self))})

    def widen(self, table: Table) -> Table:
        """Return the table definition extended with the added columns."""
        added_fields = (
            Field(name, DataType.fromDDL(spec["type"]), **spec["filling"])
            for name, spec in self.columns.items()
            if name not in table.columns
        )
        return Table(table.name, (*table.fields, *added_fields))

    def faults(self) -> dict[str, Column]:
        """Return each rule's violation condition. As in a SQL CHECK constraint, null passes."""
        return {name: ~F.expr(condition) for name, condition in self.rules.items()}

    def judge_as(self, to_stored_rows: Callable[[DataFrame], DataFrame]) -> Validator:
        """Return a validator that also checks the rules against each row as it would be stored."""
        if not self.rules:
            return judge

        def validate_with_rules(
            df: DataFrame, checks: Mapping[str, Column]
        ) -> DataFrame:
            violations = F.struct(
                *(check.alias(name) for name, check in self.faults().items())
            )
            candidates = to_stored_rows(df.withColumn("_given", F.struct("*")))
            flagged = candidates.select("_given.*", violations.alias("_breaks"))
            rule_checks = {name: F.col("_breaks")[name] for name in self.rules}
            return judge(flagged, {**checks, **rule_checks}).drop("_breaks")

        return validate_with_rules
