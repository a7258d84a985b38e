"""Read large CSV files in parallel, even when quoted values span multiple lines.

Whether a newline ends a record depends on all preceding quotes, so Spark reads a multiline CSV file
in a single task. This module reads the lines in parallel and uses a running quote count to identify
lines that belong to multiline records. Only those lines need to be reassembled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.operators.running import (
    last_seen,
    running_count,
    running_total,
    with_running_measures,
)
from kithbook.sources.workspace import ScratchSpace


def read_records(spark: SparkSession, path: str, scratch: ScratchSpace) -> DataFrame:
    """Read each CSV ``record`` in a file or folder, with its starting ``line`` within its file."""
    # Materialize the lines so that their order is deterministic across task retries.
    lines = scratch.materialize(
        spark.read.text(path, lineSep="\n").select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("turn"),
            F.regexp_count("value", F.lit('"')).alias("quotes"),
            "value",
        )
    )
    measures = {"line": running_count(), "so_far": running_total(F.col("quotes"))}
    flagged_lines = scratch.materialize(
        with_running_measures(lines, ["file"], ["block", "turn"], **measures).select(
            "file",
            "line",
            "value",
            ((F.col("so_far") - F.col("quotes")) % 2 == 0).alias("opens"),
            (F.col("so_far") % 2 == 0).alias("closes"),
        )
    )
    is_complete_record = F.col("opens") & F.col("closes")
    start_line = last_seen(F.when(F.col("opens"), F.col("line")))
    sorted_lines = F.sort_array(F.collect_list(F.struct("line", "value")))
    multiline_records = (
        with_running_measures(
            flagged_lines.filter(~is_complete_record),
            ["file"],
            ["line"],
            first_line=start_line,
        )
        .groupBy("file", "first_line")
        .agg(F.concat_ws("\n", sorted_lines["value"]))
        .drop("file")
    )
    return (
        flagged_lines.filter(is_complete_record)
        .select("line", F.col("value").alias("record"))
        .union(multiline_records)
    )
