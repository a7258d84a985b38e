"""Detect data skew: hot keys with too many rows for a single task."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Keys with fewer rows than this are not worth splitting. The session config overrides the default.
MIN_ROWS_SETTING = "spark.kithbook.minRowsToSplit"
DEFAULT_MIN_ROWS = 25_000
# Salt buckets are hashed to shuffle partitions; using several per partition evens out collisions.
SALT_BUCKETS_PER_PARTITION = 4
MAX_SALT_BUCKETS = 2**15
_SAMPLES_PER_HOT_KEY = 50
_TYPICAL_ROW_BYTES = 100


def min_rows_to_split(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_salt_buckets(spark: SparkSession) -> int:
    return min(
        SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(spark), MAX_SALT_BUCKETS
    )


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within Spark's auto-broadcast threshold."""
    return (
        _estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


@dataclass(frozen=True)
class SaltedKey:
    """A join key, the table to sample for its hot values, and the column to hash for the salt."""

    name: str
    table: DataFrame
    spread_by: str

    def hot_values(self) -> dict:
        """Map each key value with too many rows for one salt bucket to its number of buckets.

        A bucket is a fixed share of the table, so configuration bounds the number of hot values.
        """
        spark = self.table.sparkSession
        min_rows = min_rows_to_split(spark)
        max_buckets = get_max_salt_buckets(spark)
        if _estimate_size_bytes(self.table) < min_rows * _TYPICAL_ROW_BYTES:
            return {}
        fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
        counts_df = (
            self.table.select(self.name)
            .sample(fraction, seed=0)
            .groupBy(self.name)
            .count()
        )
        share = F.col("count") / counts_df.agg(F.sum("count")).scalar()
        hot_df = counts_df.filter(
            (F.col("count") >= fraction * min_rows) & (share > 1 / max_buckets)
        )
        return {
            value: min(
                max_buckets,
                math.ceil(key_share * max_buckets * SALT_BUCKETS_PER_PARTITION),
            )
            for value, key_share in hot_df.select(self.name, share).collect()
            if value is not None
        }


def salted_key(table: DataFrame, key: str, spread_by: str = "id") -> SaltedKey:
    """Create a lookup join key whose hot values are salted by the hash of ``spread_by``.

    Detecting hot values scans the key column, so ``table`` should be cheap to read. It only needs
    the same key distribution as the rows being joined, and may be the table they derive from.
    """
    return SaltedKey(key, table, spread_by)


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a scan uses file sizes and runs no job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
