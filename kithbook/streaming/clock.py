"""A stream of clock ticks, for jobs that must trigger even when no data arrives.

Each tick is a small file in the job's folder, so the checkpoint records which micro-batch saw
which timestamp, and a replayed batch sees the same one.
"""

from __future__ import annotations

import uuid
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithbook.sources import storage
from kithbook.streaming.sink import Sink

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def tick(sink: Sink, timestamp: datetime) -> None:
    """Write a tick file for ``timestamp``, unless one already exists."""
    micros = (timestamp - _EPOCH) // timedelta(microseconds=1)
    path = f"{sink.folder}/clock/{micros}"
    temp_path = f"{sink.folder}/clock/_{uuid.uuid4().hex}"
    if not storage.exists(sink.spark, path):
        storage.write_text(sink.spark, temp_path, str(micros))
        storage.rename(sink.spark, temp_path, path)


def read_ticks(sink: Sink) -> DataFrame:
    """Stream the ticks as epoch microseconds. At least one ``tick`` must have been written."""
    ticks = sink.spark.readStream.text(f"{sink.folder}/clock")
    return ticks.select(F.col("value").cast("bigint").alias("tick"))
