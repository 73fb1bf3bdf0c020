"""Approximate aggregates stay within their documented error bounds."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, octet_length, timestamp_seconds, when

from lastleg.analytics.estimates import find_heavy_hitters, reach_summaries
from lastleg.plans import network, performance, quality
from lastleg.plans.sql import get_equivalent_sql
from lastleg.vocabulary import EVENT_TIME
from tests.comparison import to_rows, run_sql

DATASETS = ["sf0.1", "awkward"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_distinct_counts_are_within_ten_percent(spark, datasets, dataset):
    exact_sql = f"""
        SELECT carrier_id, date_trunc('week', event_timestamp_parsed)::TIMESTAMP AS week, count(*),
            count(DISTINCT shipment_id), count(DISTINCT customer_id)
        FROM ({get_equivalent_sql("clean_events")})
        GROUP BY GROUPING SETS ((carrier_id, week), (carrier_id))"""
    expected = {
        (carrier, week): [
            event_count,
            *(pytest.approx(count, rel=0.1, abs=2) for count in distinct_counts),
        ]
        for carrier, week, event_count, *distinct_counts in to_rows(
            run_sql(exact_sql, datasets[dataset])
        )
    }
    actual = to_rows(performance.approx_weekly_reach(spark, datasets[dataset]))
    assert len(actual) == len(expected)
    assert {(carrier, week): counts for carrier, week, *counts in actual} == expected


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    id_col = col("id").cast("string")
    events_df = spark.range(500_000).withColumns(
        {
            "carrier_id": lit("swift"),
            EVENT_TIME: timestamp_seconds(lit(0)),
            "shipment_id": id_col,
        }
    )
    sketches_df = reach_summaries(events_df.withColumn("customer_id", id_col))
    assert sketches_df.select(octet_length("shipments")).first()[0] < 9_000


@pytest.mark.parametrize("dataset", DATASETS)
def test_quantile_rank_error_is_within_half_a_percent(spark, datasets, dataset):
    exact_sql = f"""
        SELECT carrier_id, service_level, list(transit / 3600e6 ORDER BY transit)
        FROM ({get_equivalent_sql("transit_times")}) GROUP BY ALL"""
    hours_by_group = {
        (carrier, service): hours
        for carrier, service, hours in to_rows(run_sql(exact_sql, datasets[dataset]))
    }
    for carrier, service, count, *estimates in to_rows(
        network.approx_transit_quantiles(spark, datasets[dataset])
    ):
        hours = hours_by_group.pop((carrier, service))
        assert count == len(hours) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count) + 1
            assert (
                hours[max(min_rank, 1) - 1]
                <= estimate
                <= hours[min(max_rank, count) - 1]
            )
    assert not hours_by_group


@pytest.mark.parametrize("dataset", DATASETS)
def test_heavy_hitters_include_all_frequent_keys_and_no_rare_keys(
    spark, datasets, dataset
):
    events = run_sql(
        "SELECT shipment_id, customer_id, destination_city FROM shipment_events",
        datasets[dataset],
    )
    exact_counts = Counter(
        (name, value)
        for name in events.column_names
        for value in events[name].drop_null().to_pylist()
    )
    heavy_hitters = to_rows(quality.approx_heavy_keys(spark, datasets[dataset]))
    approx_counts = {(name, value): count for name, value, count in heavy_hitters}
    half_percent = len(events) / 200
    assert {
        key for key, count in exact_counts.items() if count >= 2 * half_percent
    } <= set(approx_counts)
    assert all(
        exact_counts[key] >= half_percent >= abs(exact_counts[key] - count)
        for key, count in approx_counts.items()
    )


def test_detects_heavy_hitter_at_threshold_among_many_rare_keys(spark):
    key = when(col("id") % 100 == 0, "").when(
        col("id") % 3 > 0, col("id").cast("string")
    )
    ((_, value, count),) = to_rows(
        find_heavy_hitters(
            spark.range(0, 400_000, 1, 16).select(key.alias("key")), ["key"]
        )
    )
    assert (value, count) == ("", pytest.approx(4_000, abs=400))
