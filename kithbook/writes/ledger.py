"""Track which feed rows have been applied so that writes are idempotent.

Each write publishes the ledger as ``applied_<feed>`` alongside the updated table. A later run that
reads both skips the recorded rows, so a growing feed can be reprocessed safely. Rejected rows are
not recorded, so they are retried and can succeed once the missing data arrives.

Feeds that overwrite values also have ``sequence_of_<feed>``, which stores the sequence numbers that
set each key's values. This ensures that a late-arriving row overwrites only what it would have
overwritten had it arrived in order.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from kithbook.schema import ID, Field, Table
from kithbook.sources.tables import Source, has_table, read_if_present, read_table
from kithbook.sources.workspace import ScratchSpace
from kithbook.writes.verdicts import QUARANTINE, accepted, refused


class PreparedWrite(NamedTuple):
    """An unpublished write: one validation result per pending row, plus the output tables."""

    verdicts: DataFrame
    tables: dict[str, DataFrame]


def applied_rows(feed: Table) -> Table:
    return Table(f"applied_{feed.name}", feed.fields[:1])


def applied_sequence(feed: Table) -> Table:
    """Define the table of insert (if any) and latest update sequence numbers per ``key``."""
    columns = ("key", "made_by", "changed_by")
    return Table(f"sequence_of_{feed.name}", tuple(Field(name, ID) for name in columns))


class Ledger:
    """Processing state for one feed. ``pending`` holds the rows that no earlier run has applied.

    If ``offered`` is set, rows are read from that path instead of the source.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        feed: Table,
        scratch: ScratchSpace,
        offered: str | None = None,
    ):
        self._feed = feed
        self._applied = read_if_present(spark, source, applied_rows(feed))
        self.sequence = read_if_present(spark, source, applied_sequence(feed))
        reader = spark.read.schema(feed.struct)
        self.pending = (
            reader.parquet(offered) if offered else read_table(spark, source, feed)
        )
        if has_table(spark, source, applied_rows(feed)):
            unapplied_df = self.pending.join(self._applied, feed.key, "left_anti")
            self.pending = scratch.materialize(unapplied_df)

    def settle(self, validated_df: DataFrame) -> dict[str, DataFrame]:
        """Return the updated ledger and quarantine, given one validation result per pending row."""
        applied_df = self._applied.union(accepted(validated_df).select(self._feed.key))
        return {
            applied_rows(self._feed).name: applied_df,
            QUARANTINE: refused(validated_df).select(*self._feed.columns, "reasons"),
        }

    def advance(self, updates_df: DataFrame) -> dict[str, DataFrame]:
        """Return the sequence table with ``updates_df`` upserted by key."""
        unchanged_df = self.sequence.join(updates_df, "key", "left_anti")
        return {applied_sequence(self._feed).name: unchanged_df.unionByName(updates_df)}
