from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kithbook.analytics import sketches
from kithbook.schema import INTERACTIONS, ORDERS
from kithbook.sources.tables import read_table
from tests.support import collect_row_counts, collect_rows


@pytest.fixture(params=["large_sample", "awkward", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def test_reach_is_within_five_percent(spark, source):
    contacts_by_month_channel = defaultdict(list)
    interactions_df = read_table(spark, source, INTERACTIONS).dropna(
        subset="received_at"
    )
    for contact_id, channel, received_at in collect_rows(
        interactions_df, "contact_id", "channel", "received_at"
    ):
        contacts_by_month_channel[received_at.date().replace(day=1), channel].append(
            contact_id
        )

    estimates = collect_rows(
        sketches.approx_monthly_reach(spark, source).orderBy("activity_month")
    )
    assert len(estimates) == len(contacts_by_month_channel)
    cumulative_contacts = defaultdict(set)
    for month, channel, count, reach, reach_to_date in estimates:
        contact_ids = contacts_by_month_channel[month, channel]
        cumulative_contacts[channel].update(contact_ids)
        assert count == len(contact_ids)
        assert reach == pytest.approx(len(set(contact_ids)), rel=0.05, abs=2)
        assert reach_to_date == pytest.approx(
            len(cumulative_contacts[channel]), rel=0.05, abs=2
        )


def test_quantiles_are_observed_amounts_within_half_percent_rank_error(spark, source):
    amounts = defaultdict(list)
    for status, amount in collect_rows(
        read_table(spark, source, ORDERS), "status", "amount"
    ):
        amounts[status].append(amount)

    estimates = collect_rows(sketches.approx_order_amount_quantiles(spark, source))
    assert len(estimates) == 5 * len(amounts)
    for status, pct, count, amount in estimates:
        assert count == len(amounts[status])
        assert amount in amounts[status]
        assert (
            sum(value < amount for value in amounts[status])
            <= (pct + 0.5) * count / 100 + 1
        )
        assert (
            sum(value <= amount for value in amounts[status])
            >= (pct - 0.5) * count / 100 - 1
        )


def _assert_finds_heavy_hitters(spark, source):
    counts = collect_row_counts(read_table(spark, source, INTERACTIONS), "contact_id")
    total = counts.total()
    heavy_hitters = collect_rows(sketches.approx_busiest_contacts(spark, source))
    assert {key for key, n in counts.items() if n >= total / 1000} <= {
        row[:1] for row in heavy_hitters
    }
    for contact_id, estimate, reported_total in heavy_hitters:
        assert counts[(contact_id,)] >= total / 2000
        assert abs(estimate - counts[(contact_id,)]) <= total / 2000
        assert reported_total == total


def test_finds_all_heavy_hitters(spark, source):
    _assert_finds_heavy_hitters(spark, source)


def test_finds_heavy_hitters_at_threshold_in_long_tail_data(spark):
    row_id = F.col("id")
    contact_id = F.when(row_id % 1000 < 50, -1 - row_id % 1000).otherwise(row_id)
    null_columns = {name: F.lit(None) for name in ("channel", "notes", "received_at")}
    interactions_df = spark.range(400_000).withColumns(
        {"contact_id": contact_id, **null_columns}
    )
    _assert_finds_heavy_hitters(spark, {"interactions": interactions_df})
