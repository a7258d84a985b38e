"""Helpers for reading tables as streams and writing a stream to a sink."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kithbook.operators.joins import union_all
from kithbook.schema import Table
from kithbook.sources import storage
from kithbook.sources.publishing import (
    Draft,
    OutputConflict,
    describe_request,
    resolve_output_folder,
    publish,
)
from kithbook.sources.tables import Source, resolve_table_paths, verify_tables
from kithbook.streaming.sink import Batch, Sink

# State grows with every distinct key, so keep it off-heap unless the session overrides this.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Streams that start concurrently must not unset each other's session settings.
_STREAM_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a stream.

    ``files_per_batch`` caps the micro-batch size, and so the work lost on interruption. With an
    ``interval`` such as ``"1 minute"``, the job polls for new files until it is stopped.
    """

    files_per_batch: int = 10_000
    interval: str | None = None


CATCH_UP_TRIGGER = Pace()


def open_sink(
    spark: SparkSession,
    name: str,
    source: Source,
    output: str | None,
    reads: Sequence[Table],
    **parameters: object,
) -> Sink:
    """Verify a job's input tables and return its sink at ``output/name``.

    Fails if the input paths or ``parameters`` differ from those the job was first started with.
    """
    paths = {table: resolve_table_paths(spark, source, table) for table in reads}
    # A stream's input folder may not contain any files yet.
    tables_with_files = [
        t
        for t in reads
        if any(storage.list_data_files(spark, path) for path in paths[t])
    ]
    verify_tables(spark, source, *tables_with_files)
    folder = f"{resolve_output_folder(spark, source, output)}/{name}"
    input_paths = [
        storage.qualify_path(spark, path) for table in reads for path in paths[table]
    ]
    request = describe_request(input_paths, parameters)
    publish(spark, f"{folder}/definition", lambda staging: None, request)
    return Sink(spark, folder)


def read_stream(
    spark: SparkSession, source: Source, table: Table, pace: Pace
) -> DataFrame:
    """Read a table's existing and future files as a stream, using its declared schema."""

    def read_path(path: str) -> DataFrame:
        if not storage.is_folder(spark, path):
            # The file source requires a folder or a glob, so express a single file as a glob.
            folder, _, file_name = path.rpartition("/")
            path = f"{folder}/{{{file_name}}}"
        reader = spark.readStream.option("maxFilesPerTrigger", pace.files_per_batch)
        return reader.schema(table.struct).parquet(path)

    return union_all(map(read_path, resolve_table_paths(spark, source, table)))


def run_stream(
    stream: DataFrame,
    sink: Sink,
    process_batch: Callable[[DataFrame, Batch], None],
    pace: Pace,
) -> None:
    """Write each micro-batch of new or updated rows exactly once, using ``process_batch``."""

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write_outputs(staging: Draft) -> None:
            process_batch(staging.materialize(batch_df), Batch(sink, batch_id, staging))

        folder = sink.batch_folder(batch_id)
        if storage.exists(sink.spark, folder):
            # Replayed after a restart. The output exists, but Spark's state must still advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            publish(sink.spark, folder, write_outputs, {"batch": batch_id})

    checkpoint = f"{sink.folder}/checkpoint"
    if not storage.exists(sink.spark, checkpoint) and sink.batches():
        raise OutputConflict(
            f"{checkpoint} is lost, so new batches would pass for replayed ones"
        )
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    with _STREAM_START_LOCK, _temporary_conf_defaults(
        sink.spark, _STATE_STORE_SETTINGS
    ):
        query = (
            stream.writeStream.outputMode("update")
            .foreachBatch(publish_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset keys. A stream copies the session config on start."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
