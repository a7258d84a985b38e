"""Materialize intermediate tables in storage shared across the cluster."""

from __future__ import annotations

import re
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from kithbook.sources import storage

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may go without one, since its executors all run in one process. It then
    gets a temporary folder, which is removed when the application ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = Path(tempfile.mkdtemp(prefix="kithbook-")).as_uri()
    storage.remove_on_exit(spark, temp_dir)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/kithbook/{prefix}-{uuid.uuid4().hex}"


def write_and_read(
    spark: SparkSession, df: DataFrame, path: str, codec: str | None = None
) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. The path must not already exist."""
    df.write.parquet(path, compression=codec)
    return spark.read.schema(df.schema).parquet(path)


class ScratchSpace:
    """Temporary storage for intermediate tables, which are deleted together after use."""

    def __init__(self, spark: SparkSession, codec: str | None = None):
        self._spark = spark
        self._codec = codec
        self._folder = new_temp_path(spark, "intermediate")

    def materialize(self, df: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but the table is deleted by :meth:`discard`."""
        return _materialize(df, f"{self._folder}/{uuid.uuid4().hex}", self._codec)

    def discard(self) -> None:
        storage.remove(self._spark, self._folder)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        self.discard()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage to truncate its lineage and survive executor loss.

    Parquet is used instead of an RDD checkpoint because it supports column pruning and gives the
    planner size statistics. The table is deleted when the application exits.
    """
    spark = df.sparkSession
    path = new_temp_path(spark, "intermediate")
    materialized_df = _materialize(df, path)
    storage.remove_on_exit(spark, path)
    return materialized_df


def _materialize(df: DataFrame, path: str, codec: str | None = None) -> DataFrame:
    """Write an intermediate table and clean up the shuffle files used to compute it.

    Otherwise Spark keeps those files on the executors' disks until garbage collection runs.
    """
    spark = df.sparkSession
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        return write_and_read(spark, df, path, codec)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return write_and_read(spark, df, path, codec)
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)
