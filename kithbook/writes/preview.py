"""Preview feed processing with a dry run."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.functions.times import DEFAULT_CLOCK
from kithbook.operators.joins import union_all
from kithbook.schema import CONTACT_IMPORTS, CONTACTS, CUSTOMERS, FEEDS, STORED_TABLES
from kithbook.sources.tables import (
    Source,
    has_table,
    read_with_stored_schema,
    read_table,
)
from kithbook.sources.workspace import ScratchSpace, materialize
from kithbook.writes.contacts import prepare_upserts
from kithbook.writes.customers import prepare_promotion
from kithbook.writes.interactions import INTERACTION_LOAD
from kithbook.writes.leads import LEAD_LOAD, STAGE_UPDATE
from kithbook.writes.ledger import applied_rows, applied_sequence
from kithbook.writes.loading import ADDED
from kithbook.writes.orders import ORDER_LOAD, STATUS_UPDATE

# The writes of a full run in execution order, as (feed, target table, prepare function).
_WRITES = (
    (CONTACT_IMPORTS, CONTACTS, prepare_upserts),
    *(
        (w.feed, w.table, w.prepare)
        for w in (INTERACTION_LOAD, LEAD_LOAD, STAGE_UPDATE)
    ),
    (None, CUSTOMERS, prepare_promotion),
    *((w.feed, w.table, w.prepare) for w in (ORDER_LOAD, STATUS_UPDATE)),
)


def preview_feeds(
    spark: SparkSession, source: Source, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Count the rows that a full run would accept or reject, by feed and rejection reason.

    Nothing is published, so a faulty upstream producer can be caught before the run. Each feed is
    validated against the table state that the preceding feeds would produce. Rows applied by an
    earlier run count as ``already_applied``, and a rejected row is counted once per reason.
    """
    with ScratchSpace(spark) as scratch:
        outcomes = union_all(_simulate_writes(spark, source, clock, scratch))
        return materialize(
            outcomes.groupBy("feed", "outcome").agg(F.count("*").alias("row_count"))
        )


def _simulate_writes(
    spark: SparkSession, source: Source, clock: datetime, scratch: ScratchSpace
) -> Iterator[DataFrame]:
    feeds_and_ledgers = [
        *FEEDS,
        *map(applied_rows, FEEDS),
        *map(applied_sequence, FEEDS),
    ]
    state = {
        t.name: read_table(spark, source, t)
        for t in feeds_and_ledgers
        if has_table(spark, source, t)
    }
    state |= {
        table.name: read_with_stored_schema(spark, source, table)
        for table in STORED_TABLES
    }
    outcome = F.explode(F.split(F.coalesce("reasons", F.lit("accepted")), ","))
    for feed, table, prepare in _WRITES:
        validated_df, output_tables = prepare(spark, state, clock, scratch)
        df = output_tables[table.name]
        if ADDED in output_tables:
            df = df.unionByName(output_tables[ADDED], allowMissingColumns=True).select(
                df.columns
            )
        state[table.name] = df
        if feed:
            feed_name = F.lit(feed.name).alias("feed")
            yield validated_df.select(feed_name, outcome.alias("outcome"))
            if applied_rows(feed).name in state:
                feed_keys = state[feed.name].select(feed.key).distinct()
                applied_df = feed_keys.join(
                    state[applied_rows(feed).name], feed.key, "left_semi"
                )
                yield applied_df.select(
                    feed_name, F.lit("already_applied").alias("outcome")
                )
