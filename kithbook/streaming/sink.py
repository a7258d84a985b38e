"""Exactly-once tables on plain Parquet.

Each micro-batch publishes one folder, ``batches/<number>``, with its rows for all of the job's
tables. A keyed table stores only the changed rows, so write cost scales with the batch rather than
the table. Periodically a batch stores a full snapshot instead, which bounds the number of deltas
that a reader has to merge.

A *partitioned* table is never fully rewritten. An index maps each partition to the batches that
contain its rows, so readers can skip the other batches, and each partition is compacted separately.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from kithbook.concurrency import run_concurrently
from kithbook.operators.joins import union_all
from kithbook.operators.latest import first_per_key
from kithbook.sources import storage
from kithbook.sources.publishing import Draft, read_json
from kithbook.sources.tables import dataset_path, create_empty_df

BATCHES_PER_SNAPSHOT = 16

_BATCH_FIELD = StructField("_batch", IntegerType())
_FIRST_BATCHES_SCHEMA = "map<string, int>"


@dataclass(frozen=True)
class StreamingTable:
    """An output table of a streaming job.

    Without ``keys`` it is append-only. With them, a later row replaces an earlier one, or deletes
    it if the later row's ``removed_flag`` column is true. ``part`` names a numeric partition
    column, which must be constant per key and have low cardinality, like calendar days.
    """

    name: str
    ddl: str
    keys: tuple[str, ...] = ()
    removed_flag: str | None = None
    part: str | None = None

    @property
    def struct(self) -> StructType:
        return StructType.fromDDL(self.ddl)


@dataclass(frozen=True)
class Sink:
    """The output folder of a streaming job. ``initial`` seeds tables that do not start empty."""

    spark: SparkSession
    folder: str
    initial: Mapping[StreamingTable, DataFrame] = field(default_factory=dict)

    def batch_folder(self, number: int) -> str:
        return f"{self.folder}/batches/{number:010}"

    def batches(self) -> list[int]:
        """Return the ids of the published batches in ascending order."""
        names = storage.list_names(self.spark, f"{self.folder}/batches")
        return [int(name) for name in names if name.isdigit()]

    def read(
        self,
        table: StreamingTable,
        before: int | None = None,
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the table or the given ``partitions``, optionally as it was ``before`` a batch id."""
        if before is None:
            before = max(self.batches(), default=-1) + 1
        if before == 0:
            return self.initial.get(table, create_empty_df(self.spark, table.struct))
        if not table.keys:
            return self._scan(table, range(before))
        if table.part:
            return self._read_parts(table, self.index(table, before), partitions)
        snapshot_id = next(filter(_is_snapshot, reversed(range(before))))
        snapshot = self._scan(table, [snapshot_id])
        deltas = [
            self._scan(table, [batch_id]).withColumn("_batch", F.lit(batch_id))
            for batch_id in range(snapshot_id + 1, before)
        ]
        if not deltas:
            return snapshot
        changes = first_per_key(union_all(deltas), table.keys, F.desc("_batch")).drop(
            "_batch"
        )
        return _merge_changes(table, snapshot, changes)

    def index(self, table: StreamingTable, before: int) -> dict[int, list[int]]:
        """Map each partition to the batches containing its rows, from its latest snapshot on."""
        if before == 0:
            return {}
        index = read_json(
            self.spark, self.batch_folder(before - 1), f"{table.name}_index"
        )
        return {int(partition): batch_ids for partition, batch_ids in index.items()}

    def _read_parts(
        self,
        table: StreamingTable,
        index: Mapping[int, list[int]],
        partitions: Collection[int] | None,
    ) -> DataFrame:
        pruned_index = {
            p: ids for p, ids in index.items() if partitions is None or p in partitions
        }
        if not pruned_index:
            return create_empty_df(self.spark, table.struct)
        batch_ids = sorted(set(chain(*pruned_index.values())))
        rows = self._scan(table, batch_ids, _BATCH_FIELD)
        rows = rows.filter(f"{table.part} IN ({', '.join(map(str, pruned_index))})")
        # A batch may also contain stale rows of a partition that has since been compacted.
        if first_batch_ids := {
            p: ids[0] for p, ids in pruned_index.items() if ids[0] > batch_ids[0]
        }:
            first_batch_id = F.from_json(
                F.lit(json.dumps(first_batch_ids)), _FIRST_BATCHES_SCHEMA
            )[F.col(table.part).cast("string")]
            rows = rows.filter(F.col(_BATCH_FIELD.name) >= F.zeroifnull(first_batch_id))
        if any(len(ids) > 1 for ids in pruned_index.values()):
            rows = first_per_key(rows, table.keys, F.desc(_BATCH_FIELD.name))
        return _drop_tombstones(table, rows).drop(_BATCH_FIELD.name)

    def _scan(
        self,
        table: StreamingTable,
        batch_ids: Iterable[int],
        *extra_fields: StructField,
    ) -> DataFrame:
        paths = [
            dataset_path(self.batch_folder(batch_id), table.name)
            for batch_id in batch_ids
        ]
        return self.spark.read.schema(
            StructType([*table.struct, *extra_fields])
        ).parquet(*paths)


@dataclass(frozen=True)
class Batch:
    """A micro-batch that is being written."""

    sink: Sink
    number: int
    draft: Draft

    def read(
        self, table: StreamingTable, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table or the given ``partitions`` as of the previous batch."""
        return self.sink.read(table, self.number, partitions)

    def parts(self, table: StreamingTable) -> list[int]:
        return list(self.sink.index(table, self.number))

    def recall(self, name: str) -> dict:
        """Read the previous batch's JSON metadata for ``name``; empty for the first batch."""
        if self.number == 0:
            return {}
        return read_json(self.sink.spark, self.sink.batch_folder(self.number - 1), name)

    def write(self, changes: Mapping[StreamingTable, DataFrame]) -> None:
        """Write the new and changed rows of each table."""
        run_concurrently(
            self.sink.spark, [partial(self._write, *item) for item in changes.items()]
        )

    def reserve_ids(self, count: int, max_stored_id: int) -> int:
        """Reserve ``count`` ids unused by earlier batches, and return the id preceding them."""
        id_offset = max(max_stored_id, self.recall("numbering").get("highest_id", 0))
        self.draft.write_json("numbering", {"highest_id": id_offset + count})
        return id_offset

    def _write(self, table: StreamingTable, changes: DataFrame) -> None:
        rows = changes.select(table.struct.names)
        if table.part:
            rows = self._indexed(table, rows)
        elif table.keys and _is_snapshot(self.number):
            rows = _merge_changes(table, self.read(table), rows)
        self.draft.write(table.name, rows)

    def _indexed(self, table: StreamingTable, changes: DataFrame) -> DataFrame:
        """Index the changed partitions, compacting those that span too many batches."""
        index = self.sink.index(table, self.number)
        changed_partitions = [
            p for (p,) in changes.select(table.part).distinct().collect()
        ]
        index |= {p: [*index.get(p, []), self.number] for p in changed_partitions}
        if to_compact := [
            p for p in changed_partitions if len(index[p]) > BATCHES_PER_SNAPSHOT
        ]:
            # Keep tombstones, since the uncompacted partitions still need them.
            changes = _filter_unchanged_rows(
                table, self.read(table, to_compact), changes
            ).unionByName(changes)
            index |= dict.fromkeys(to_compact, [self.number])
        self.draft.write_json(f"{table.name}_index", index)
        # Sort so that readers can skip other partitions using Parquet statistics.
        return changes.withColumn(_BATCH_FIELD.name, F.lit(self.number)).orderBy(
            table.part, *table.keys
        )


def _is_snapshot(number: int) -> bool:
    return number % BATCHES_PER_SNAPSHOT == 0


def _merge_changes(
    table: StreamingTable, rows: DataFrame, changes: DataFrame
) -> DataFrame:
    return _filter_unchanged_rows(table, rows, changes).unionByName(
        _drop_tombstones(table, changes)
    )


def _filter_unchanged_rows(
    table: StreamingTable, rows: DataFrame, changes: DataFrame
) -> DataFrame:
    # Compare the keys as a struct to make the join null-safe.
    join_key = F.struct(*table.keys)
    return rows.join(
        changes.select(join_key.alias("_key")), join_key == F.col("_key"), "left_anti"
    )


def _drop_tombstones(table: StreamingTable, rows: DataFrame) -> DataFrame:
    return rows.filter(~F.col(table.removed_flag)) if table.removed_flag else rows
