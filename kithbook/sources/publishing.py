"""Atomic, idempotent publishing of step output.

A step writes all output to a hidden staging folder, which is renamed on success. The final folder
therefore acts as a completion marker, and a restart skips the step. Existing output is never
overwritten.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kithbook.concurrency import run_concurrently
from kithbook.schema import Table
from kithbook.sources import storage
from kithbook.sources.tables import (
    MANIFEST,
    Source,
    dataset_path,
    get_source_folders,
    is_published,
    resolve_table_paths,
    verify_tables,
)
from kithbook.sources.workspace import ScratchSpace, new_temp_path, write_and_read

_CODEC_SETTING = "spark.sql.parquet.compression.codec"


class OutputConflict(ValueError):
    """The output folder overlaps an input or already contains the result of a different request."""


class Draft(ScratchSpace):
    """A hidden folder for a step's unpublished output, plus scratch space for intermediate tables.

    The data is mostly text, so compression defaults to zstd unless the session configures a codec.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, spark.conf.get(_CODEC_SETTING, None) or "zstd")
        self.path = f"{parent}/_draft-{uuid.uuid4().hex}"

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a table to the staging folder and return a DataFrame that reads it back."""
        return write_and_read(
            self._spark, rows, dataset_path(self.path, name), self._codec
        )

    def fill(self, rows: DataFrame) -> None:
        """Write a single table to the root of the staging folder as the entire output."""
        rows.write.option("compression", self._codec).parquet(self.path)

    def write_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Write several independent tables concurrently."""
        return run_concurrently(
            self._spark, [partial(self.write, *item) for item in tables.items()]
        )

    def write_json(self, name: str, value: Mapping) -> None:
        """Write metrics or metadata to a JSON file in the staging folder."""
        storage.write_text(
            self._spark, f"{self.path}/{name}.json", json.dumps(value, indent=2)
        )

    def discard(self) -> None:
        """Delete the intermediate tables and, if it was not published, the staging folder."""
        super().discard()
        storage.remove(self._spark, self.path)


def publish(
    spark: SparkSession, folder: str, build: Callable[[Draft], object], request: Mapping
) -> None:
    """Run ``build`` and publish to ``folder``, unless already published for this ``request``."""
    if storage.exists(spark, folder):
        if not is_published(spark, folder):
            raise OutputConflict(f"{folder} exists, but is not published output")
        published_request = read_json(spark, folder, MANIFEST)["request"]
        if published_request != request:
            raise OutputConflict(
                f"{folder} was made for {published_request}, not for {request}"
            )
        return
    staging = Draft(spark, folder.rpartition("/")[0])
    try:
        build(staging)
        now = datetime.now(UTC).isoformat(timespec="microseconds")
        staging.write_json(MANIFEST, {"request": request, "published_at": now})
        storage.rename(spark, staging.path, folder)
    finally:
        staging.discard()


def resolve_output_folder(
    spark: SparkSession, source: Source, output: str | None
) -> str:
    """Return the validated URI of ``output``, or a new path in the shared folder if it is None."""
    if output is None:
        return new_temp_path(spark, "output")
    target = storage.qualify_path(spark, os.fspath(output))
    for folder in (
        storage.qualify_path(spark, folder) for folder in get_source_folders(source)
    ):
        first_segment = target.removeprefix(f"{folder}/").partition("/")[0]
        if target == folder or first_segment.endswith(".parquet"):
            raise OutputConflict(
                f"the output {output} would land among the tables of {folder}"
            )
    return target


def fingerprint_paths(spark: SparkSession, paths: Sequence[str]) -> dict[str, str]:
    """Map each path to a hash of its files' names, sizes and modification times."""
    listings = (
        json.dumps(storage.list_data_files(spark, path), sort_keys=True)
        for path in paths
    )
    return {
        storage.qualify_path(spark, path): hashlib.sha256(listing.encode()).hexdigest()
        for path, listing in zip(paths, listings)
    }


def fingerprint_inputs(
    spark: SparkSession, source: Source, tables: Sequence[Table]
) -> dict:
    """Fingerprint each input path so that a restart can detect changed inputs.

    DataFrame inputs use their plan's semantic hash, which is stable only within one application.
    """
    if not get_source_folders(source):
        return {table.name: source[table.name].semanticHash() for table in tables}
    return fingerprint_paths(
        spark, [path for t in tables for path in resolve_table_paths(spark, source, t)]
    )


def describe_request(inputs: object, parameters: Mapping[str, object]) -> dict:
    return {
        "inputs": inputs,
        "parameters": {key: str(value) for key, value in parameters.items()},
    }


def run_step(
    spark: SparkSession,
    name: str,
    source: Source,
    output: str | None,
    input_tables: Sequence[Table],
    build: Callable[[Draft], object],
    **parameters: object,
) -> str:
    """Validate a step's input schemas, publish its result to ``output/name`` and return that path.

    The manifest records the input fingerprints and ``parameters``, so a restart skips the step but
    never reuses output from a run with different inputs or a different run timestamp.
    """

    def verify_and_build(staging: Draft) -> None:
        verify_tables(spark, source, *input_tables)
        build(staging)

    folder = f"{resolve_output_folder(spark, source, output)}/{name}"
    request = describe_request(
        fingerprint_inputs(spark, source, input_tables), parameters
    )
    publish(spark, folder, verify_and_build, request)
    return folder


def resolve_published_source(
    spark: SparkSession, source: Source, output: str
) -> list[str]:
    """Return the source folders followed by the steps published in ``output``, oldest first."""
    folders = (
        f"{output}/{name}"
        for name in storage.list_names(spark, output)
        if name[0] != "_"
    )
    steps = [folder for folder in folders if is_published(spark, folder)]
    if not steps:
        raise FileNotFoundError(f"no step is published in {output}")
    steps.sort(key=lambda step: read_json(spark, step, MANIFEST)["published_at"])
    return [*get_source_folders(source), *steps]


def read_output(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table that a step published in ``folder``."""
    return spark.read.parquet(dataset_path(folder, name))


def read_json(spark: SparkSession, folder: str, name: str) -> dict:
    """Read a JSON file that a step published in ``folder``."""
    return json.loads(storage.read_text(spark, f"{folder}/{name}.json"))
