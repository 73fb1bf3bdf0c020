"""Test query plan properties that matter at cluster scale but do not show up in results on small data."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_format,
    floor,
    get,
    lit,
    md5,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
    xxhash64,
)

from lastleg.analytics import (
    alerts,
    bookings,
    disputes,
    journeys,
    network,
    outcome_odds,
    performance,
    quality,
    sla,
)
from lastleg.analytics.cleaning import clean_events, dedup_events
from lastleg.analytics.state import get_latest_per_shipment
from lastleg.functions.times import HOUR
from lastleg.operators import joins
from lastleg.operators.sequences import max_so_far, min_from_now
from lastleg.plans import get_all_jobs
from lastleg.session import overridden
from lastleg.sources import keyed_tables
from lastleg.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    create_scratch_folder,
)
from lastleg.streaming import dispatches
from lastleg.streaming.state import StateTable
from lastleg.vocabulary import EVENT_TIME, INGESTED_AT, KNOWN_STATUSES
from tests.executed_plans import CLUSTER_SETTINGS, get_executed_plan, iter_shuffle_sizes
from tests.samples import NOON, clean, event


@pytest.fixture(scope="module")
def skewed(spark) -> DataFrame:
    """Return raw events for one carrier and lane; a third share one shipment and a third duplicate one event."""
    skew_group = col("id") % 3
    event_num = when(skew_group == 0, 0).otherwise(col("id"))
    seconds = 1_704_067_200 + pmod(xxhash64(event_num), lit(25 * 86_400))
    timestamp = date_format(timestamp_seconds(seconds), "yyyy-MM-dd'T'HH:mm:ss.S")
    columns = {
        **{
            name: lit(value)
            for name, value in event(region="North", _source_file="feed.json").items()
        },
        "event_id": md5(event_num.cast("string")),
        "shipment_id": when(skew_group == 1, "placeholder").otherwise(
            md5(floor(event_num / 9).cast("string"))
        ),
        "status": get(
            lit(list(KNOWN_STATUSES)), pmod(F.hash(event_num), lit(len(KNOWN_STATUSES)))
        ),
        "event_timestamp": timestamp,
        "estimated_delivery_ts": timestamp,
        "weight_kg": lit(1.5).cast("float"),
        INGESTED_AT: timestamp_seconds(
            seconds - seconds % 3600 + 3600 * (1 + col("id") % 2)
        ),
    }
    return materialize(spark.range(0, 150_000, 1, 2).withColumns(columns))


def make_skewed_requests(raw: DataFrame) -> DataFrame:
    """Derive a booking and a dispute from each event, preserving the input's skew."""
    aliases = {
        "dispute_id": "id",
        "booking_id": "id",
        "disputed_at": EVENT_TIME,
        "created_at": EVENT_TIME,
    }
    return clean_events(raw).withColumns(
        {name: col(source) for name, source in aliases.items()}
    )


REPORT_QUERIES = {
    "state": lambda raw: get_latest_per_shipment(clean_events(raw)),
    "first copies": lambda raw: dedup_events(clean_events(raw)),
    "milestones": lambda raw: journeys.milestones(clean_events(raw)),
    "intervals": lambda raw: journeys.build_status_intervals(
        journeys.build_shipment_timelines(clean_events(raw))
    ),
    "transitions": lambda raw: journeys.summarize_status_transitions(
        journeys.build_shipment_timelines(clean_events(raw))
    ),
    "lanes": lambda raw: network.compute_lane_transit_times(
        network.transit_times(clean_events(raw))
    ),
    "attempts": lambda raw: performance.summarize_first_attempt_success(
        clean_events(raw)
    ),
    "regions": lambda raw: performance.build_regional_rollup(clean_events(raw)),
    "backtest": lambda raw: sla.backtest_alerts(clean_events(raw), NOON, [4]),
    "files": quality.source_file_quality,
}
JOIN_QUERIES = {
    "lookup": lambda raw: disputes.shipment_lookup(
        make_skewed_requests(raw), get_latest_per_shipment(clean_events(raw))
    ),
    "evidence": lambda raw: disputes.build_dispute_evidence(
        make_skewed_requests(raw), clean_events(raw)
    ),
    "plan": lambda raw: bookings.compare_planned_and_actual_scans(
        make_skewed_requests(raw).drop("status"), clean_events(raw)
    ),
}


@pytest.mark.parametrize("report", REPORT_QUERIES)
def test_hot_key_does_not_skew_shuffle_partitions(spark, skewed, report):
    with overridden(spark, CLUSTER_SETTINGS):
        result_df = REPORT_QUERIES[report](skewed)
        result_df.toArrow()
    shuffle_sizes = list(
        iter_shuffle_sizes(result_df._jdf.queryExecution().executedPlan())
    )
    assert max(map(max, shuffle_sizes)) < 0.15 * max(map(sum, shuffle_sizes))


def evidence_for_each(events: DataFrame) -> DataFrame:
    disputes_df = events.select(
        col("id").alias("dispute_id"),
        "shipment_id",
        col(EVENT_TIME).alias("disputed_at"),
    )
    return disputes.build_dispute_evidence(
        disputes_df.filter("dispute_id % 3 != 0"), events
    )


def first_batch_of_dispatches(events: DataFrame) -> DataFrame:
    batch_df = dispatches._build_timeline(events)
    return dispatches._find_changed_matches(
        batch_df, batch_df.withColumn("stored", col("result")).limit(0), 12 * HOUR
    )


TIMELINE_QUERIES = {
    "transitions": lambda events: journeys.summarize_status_transitions(
        journeys.build_shipment_timelines(events)
    ),
    "handoffs": lambda events: journeys.carrier_handoffs(
        journeys.build_shipment_timelines(events)
    ),
    "odds": lambda events: outcome_odds.compute_delivery_probabilities(
        journeys.build_shipment_timelines(events)
    ),
    "evidence": evidence_for_each,
    "dispatches": first_batch_of_dispatches,
    "runs": lambda events: journeys.build_status_intervals(
        journeys.build_shipment_timelines(events)
    ),
    "previous": lambda events: journeys.sequence_violations(
        journeys.build_shipment_timelines(events)
    ),
    "revisions": lambda events: journeys.promise_revisions(
        journeys.build_shipment_timelines(events)
    ),
    "so far": lambda events: max_so_far(
        journeys.build_shipment_timelines(events),
        ["shipment_id"],
        EVENT_TIME,
        "status",
        lit(True),
    ),
    "ahead": lambda events: min_from_now(
        journeys.build_shipment_timelines(events),
        ["shipment_id"],
        EVENT_TIME,
        "status",
        lit(True),
    ),
}


@pytest.mark.parametrize("timeline", TIMELINE_QUERIES)
def test_event_burst_does_not_skew_shuffle_partitions(spark, skewed, timeline):
    burst_time = timestamp_micros(
        1_704_067_200_000_000 + pmod(xxhash64("id"), lit(60_000_000))
    )
    time = when(col("shipment_id") == "placeholder", burst_time).otherwise(
        col(EVENT_TIME)
    )
    carrier = pmod(xxhash64("event_id"), lit(3)).cast("string")
    with overridden(spark, CLUSTER_SETTINGS):
        result_df = TIMELINE_QUERIES[timeline](
            clean_events(skewed).withColumns({EVENT_TIME: time, "carrier_id": carrier})
        )
        result_df.toArrow()
    shuffle_sizes = list(
        iter_shuffle_sizes(result_df._jdf.queryExecution().executedPlan())
    )
    assert max(map(max, shuffle_sizes)) < 0.15 * max(map(sum, shuffle_sizes))


def get_alert_shuffle_sizes(events: DataFrame) -> list[list[int]]:
    spark = events.sparkSession
    with overridden(spark, CLUSTER_SETTINGS):
        result_df = alerts.get_alert_changes_per_load(
            events, spark.createDataFrame([], alerts.ALERT_COLUMNS), None, NOON
        )
        result_df.toArrow()
    return list(iter_shuffle_sizes(result_df._jdf.queryExecution().executedPlan()))


def test_alerts_shuffle_short_timelines_once(skewed):
    shuffle_totals = list(map(sum, get_alert_shuffle_sizes(clean_events(skewed))))
    assert sum(shuffle_totals) < 1.1 * max(shuffle_totals)


def test_shipment_in_many_loads_does_not_skew_alert_partitions(skewed):
    per_row_ingested_at = timestamp_micros(unix_micros(INGESTED_AT) + col("id"))
    shuffle_sizes = get_alert_shuffle_sizes(
        clean_events(skewed).withColumn(INGESTED_AT, per_row_ingested_at)
    )
    assert max(map(max, shuffle_sizes)) < 0.15 * max(map(sum, shuffle_sizes))


@pytest.mark.parametrize("join", JOIN_QUERIES)
def test_aqe_splits_skewed_join_partitions(spark, skewed, join):
    low_skew_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with overridden(spark, {**CLUSTER_SETTINGS, **low_skew_threshold_conf}):
        result_df = JOIN_QUERIES[join](skewed)
        result_df.toArrow()
    assert "skew=true" in get_executed_plan(result_df)


@pytest.mark.parametrize(
    ("job", "further_columns"),
    [
        ("shipment_milestones", {"status"}),
        ("status_distribution", {"status", "carrier_id", INGESTED_AT}),
        ("carrier_weekly_trend", {"status", "carrier_id", "service_level"}),
        ("null_audit", {"estimated_delivery_ts"}),
    ],
)
def test_reports_scan_once_with_column_pruning(spark, datasets, job, further_columns):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        (read_schema,) = re.findall(
            r"ReadSchema: struct<(.*)>",
            get_executed_plan(get_all_jobs()[job](spark, datasets["sf0.001"])),
        )
    assert set(re.findall(r"(\w+):", read_schema)) == {
        "event_id",
        "shipment_id",
        "event_timestamp",
        *further_columns,
    }


def test_large_state_is_prefiltered_before_shuffle(spark, folder, skewed, monkeypatch):
    monkeypatch.setattr(keyed_tables, "MIN_ROWS_TO_NARROW", 10_000)
    state = StateTable(folder)
    updates_df = clean(spark, [event("placeholder", hours=999)])
    state.merge(clean_events(skewed))
    state.merge(updates_df)
    with state.rows_for(updates_df) as matched_df:
        assert len(matched_df.toArrow()) == 1
        assert (
            sum(
                map(
                    sum,
                    iter_shuffle_sizes(matched_df._jdf.queryExecution().executedPlan()),
                )
            )
            < 2_000
        )


def test_prefilter_is_skipped_above_max_filter_keys(spark, folder, monkeypatch):
    monkeypatch.setattr(keyed_tables, "MIN_ROWS_TO_NARROW", 1)
    for module in (joins, keyed_tables):
        monkeypatch.setattr(module, "MAX_FILTER_KEYS", 5)
    state = StateTable(folder)
    state.merge(clean(spark, [event(f"s{i}") for i in range(20)]))
    for num_keys in (2, 10):
        with state.rows_for(
            clean(spark, [event(f"s{i}") for i in range(num_keys)])
        ) as matched_df:
            assert ("bit_or" in get_executed_plan(matched_df), matched_df.count()) == (
                num_keys <= 5,
                num_keys,
            )


def test_scratch_files_are_written_to_checkpoint_dir(spark):
    (file_path,) = materialize(spark.range(0, 5, 1, 1)).inputFiles()
    assert spark.conf.get(CHECKPOINT_SETTING) in file_path


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark):
    sc = spark.sparkContext
    with (
        overridden(
            spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
        ),
        overridden(spark, {CHECKPOINT_SETTING: ""}),
        patch.object(sc, "getCheckpointDir", lambda: None),
        patch.object(sc, "master", "yarn"),
        pytest.raises(RuntimeError, match=CHECKPOINT_SETTING),
    ):
        create_scratch_folder(spark, "step")
