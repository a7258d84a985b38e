"""Customer segmentation by k-means clustering, as an alternative to fixed tiers."""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.functions.times import DEFAULT_CLOCK, days_before
from kithbook.schema import ORDERS
from kithbook.sources.publishing import Draft, read_output, run_step
from kithbook.sources.tables import Source, read_table

_RFM_COLUMNS = ("recency_days", "order_count", "order_total")


def customer_segments(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
    segments: int = 5,
) -> DataFrame:
    """Cluster buyers with k-means on recency, order count and spend; segment 0 spends least.

    The published ``segment_profiles`` table holds each segment's size, centroid and variance.
    """

    def build(staging: Draft) -> None:
        buyers = staging.materialize(
            read_table(spark, source, ORDERS)
            .filter(F.col("created_at").isNotNull())
            .groupBy("customer_id")
            .agg(
                days_before(clock, F.max("created_at")).alias("recency_days"),
                F.count("*").alias("order_count"),
                F.sum("amount").alias("order_total"),
            )
        )
        segmented = _assign_segments(_add_scaled_features(buyers), segments)
        features = [F.col("point")[index] for index in range(len(_RFM_COLUMNS))]
        profiles = segmented.groupBy("segment").agg(
            F.count("*").alias("size"),
            F.array(*map(F.avg, features)).alias("mean_point"),
            sum(map(F.var_pop, features)).alias("mean_squared_distance"),
            *(
                F.avg(name).cast("double").alias(f"mean_{name}")
                for name in _RFM_COLUMNS
            ),
        )
        staging.write_all(
            {"segments": segmented.drop("point"), "segment_profiles": profiles}
        )

    folder = run_step(
        spark,
        "customer_segments",
        source,
        output,
        [ORDERS],
        build,
        clock=clock,
        segments=segments,
    )
    return read_output(spark, folder, "segments")


def _add_scaled_features(buyers: DataFrame) -> DataFrame:
    """Add the RFM features as ``point``, log-transformed to reduce skew and then standardised."""
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in _RFM_COLUMNS
    ]
    stats = buyers.agg(
        *(F.array(F.avg(value), F.stddev_pop(value)) for value in log_features)
    ).first()
    scaled_features = [
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, (mean, stddev) in zip(log_features, stats)
    ]
    return buyers.withColumn("point", F.array(*scaled_features))


def _assign_segments(buyers: DataFrame, segments: int) -> DataFrame:
    if buyers.isEmpty():
        return buyers.withColumn("segment", F.lit(0))
    vectors = buyers.withColumn("features", array_to_vector("point"))
    model = KMeans(k=segments, maxIter=50, tol=0.005, solver="row", seed=1).fit(vectors)
    centroid_spend = np.array(model.clusterCenters())[
        :, _RFM_COLUMNS.index("order_total")
    ]
    segment = F.get(F.lit(centroid_spend.argsort().argsort().tolist()), "prediction")
    return model.transform(vectors).select(*buyers.columns, segment.alias("segment"))
