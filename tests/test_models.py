"""Models use the correct examples and labels, beat naive baselines on holdout data, and avoid data leakage."""

import random
from collections.abc import Sequence
from datetime import timedelta
from statistics import fmean

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from lastleg.functions.statuses import first_time_of
from lastleg.functions.times import instant, plus_hours
from lastleg.models import shipments
from lastleg.models.feed_health import detect_feed_anomalies
from lastleg.models.volume import daily_volume_forecast
from lastleg.plans import inputs, predictions
from lastleg.plans.inputs import REPORT_CLOCK, TRAINING_END
from lastleg.plans.sql import get_equivalent_sql
from lastleg.vocabulary import EVENT_TIME, OUT_FOR_DELIVERY, PICKED_UP
from tests.comparison import assert_matches_sql, assert_same_rows, to_rows, run_sql
from tests.samples import NOON, at, clean, event, make_raw_df

# Maps each job to the SQL query for its ground-truth labels and the upper bound on its predictions.
MODEL_CASES = {
    "late_delivery_model": ("late_deliveries", 1),
    "failed_attempt_model": ("failed_first_attempts", 1),
    "delivery_time_model": ("later_transit_hours", 10**6),
    "daily_volume_forecast": ("forecast_week_volumes", 10**6),
}


def compute_roc_auc(labels: Sequence[bool], probabilities: Sequence[float]) -> float:
    positives = sum(labels)
    negatives = len(labels) - sum(labels)
    return (
        pd.Series(probabilities).rank()[list(labels)].sum()
        - positives * (positives + 1) / 2
    ) / (positives * negatives)


@pytest.mark.parametrize("job", MODEL_CASES)
def test_every_holdout_example_has_label_and_prediction(spark, datasets, job):
    labels_query, max_prediction = MODEL_CASES[job]
    result_df = getattr(predictions, job)(spark, datasets["awkward"])
    *ground_truth_cols, prediction_col = result_df.columns
    assert_matches_sql(
        result_df.select(*ground_truth_cols),
        get_equivalent_sql(labels_query),
        datasets["awkward"],
    )
    predicted = [value for (value,) in to_rows(result_df.select(prediction_col))]
    assert predicted and all(0 <= value <= max_prediction for value in predicted)


@pytest.mark.parametrize("job", ["late_delivery_model", "failed_attempt_model"])
def test_classifiers_meet_auc_and_calibration_thresholds_on_holdout(
    spark, datasets, job
):
    _, labels, probabilities = zip(
        *to_rows(getattr(predictions, job)(spark, datasets["sf0.1"])), strict=True
    )
    assert compute_roc_auc(labels, probabilities) >= 0.64
    assert fmean(probabilities) == pytest.approx(fmean(labels), abs=0.05)


def test_open_shipment_risk_predicts_actual_outcomes(spark, datasets):
    scored = to_rows(
        predictions.open_shipment_risk(
            spark, datasets["sf0.1"], REPORT_CLOCK - timedelta(days=5)
        )
    )
    ground_truth = sorted(
        to_rows(
            run_sql(get_equivalent_sql("open_shipment_outcomes"), datasets["sf0.1"])
        )
    )
    assert [row[:2] for row in sorted(scored)] == [row[:2] for row in ground_truth]
    assert (
        compute_roc_auc(
            [row[2] for row in ground_truth], [row[2] for row in sorted(scored)]
        )
        >= 0.64
    )
    for hours, tolerance in [(10**6, 0.05), (4, 0.10)]:
        due_by = NOON - timedelta(days=5) + timedelta(hours=hours)
        predicted, observed = (
            fmean(row[2] for row in rows if row[1] <= due_by)
            for rows in (scored, ground_truth)
        )
        assert predicted == pytest.approx(observed, abs=tolerance)


def test_delivery_time_model_beats_median_baseline(spark, datasets):
    baseline_sql = f"""
        SELECT median(date_diff('microsecond', picked_up_at, delivered_at)) / 3600e6
        FROM ({get_equivalent_sql("shipment_milestones")})
        WHERE picked_up_at < '2024-01-22' AND delivered_at >= picked_up_at"""
    ((median,),) = to_rows(run_sql(baseline_sql, datasets["sf0.1"]))
    scored = to_rows(predictions.delivery_time_model(spark, datasets["sf0.1"]))
    baseline_error = sum(abs(actual - median) for _, actual, _ in scored)
    assert (
        sum(abs(actual - predicted) for _, actual, predicted in scored)
        <= 0.85 * baseline_error
    )


def test_forecast_beats_daily_mean_baseline(spark, datasets):
    baseline_sql = f"""
        SELECT carrier_id, sum(volume) / 21 FROM ({get_equivalent_sql("daily_volumes")})
        WHERE day BETWEEN '2024-01-01' AND '2024-01-21' GROUP BY ALL"""
    mean_by_carrier = dict(to_rows(run_sql(baseline_sql, datasets["sf0.1"])))
    forecast_rows = to_rows(predictions.daily_volume_forecast(spark, datasets["sf0.1"]))
    baseline_error = sum(
        abs(actual - mean_by_carrier.get(carrier, 0))
        for carrier, _, actual, _ in forecast_rows
    )
    assert (
        sum(abs(actual - forecast) for *_, actual, forecast in forecast_rows)
        <= 0.6 * baseline_error
    )


@pytest.mark.parametrize(
    ("model", "moment"),
    [
        (
            lambda events_df: shipments.predict_late_delivery(
                events_df, TRAINING_END, REPORT_CLOCK
            ),
            PICKED_UP,
        ),
        (
            lambda events_df: shipments.predict_delivery_time(events_df, TRAINING_END),
            PICKED_UP,
        ),
        (
            lambda events_df: shipments.predict_failed_attempt(events_df, TRAINING_END),
            OUT_FOR_DELIVERY,
        ),
    ],
    ids=["late", "hours", "failure"],
)
def test_future_events_do_not_leak_into_predictions(spark, datasets, model, moment):
    events_df = inputs.read_events(spark, datasets["sf0.001"])
    prediction_times_df = events_df.groupBy("shipment_id").agg(
        first_time_of(moment).alias("moment")
    )
    is_future = (col("moment") >= instant(TRAINING_END)) & (
        col(EVENT_TIME) > col("moment")
    )
    future_overrides = {
        **dict.fromkeys(
            ["carrier_id", "service_level", "origin_city", "destination_city"],
            lit("other"),
        ),
        "weight_kg": lit(77).cast("float"),
        EVENT_TIME: plus_hours(EVENT_TIME, 500),
    }
    altered_df = events_df.join(prediction_times_df, "shipment_id").withColumns(
        {
            name: when(is_future, value).otherwise(col(name))
            for name, value in future_overrides.items()
        }
    )
    before, after = (
        {shipment_id: value for shipment_id, _, value in to_rows(model(df))}
        for df in (events_df, altered_df)
    )
    assert before and before == pytest.approx(
        {shipment_id: after[shipment_id] for shipment_id in before}, rel=1e-6
    )


def test_forecast_week_does_not_leak_into_training(spark, datasets):
    events_df = inputs.read_events(spark, datasets["sf0.001"])
    training_df = events_df.where(col(EVENT_TIME) < instant(TRAINING_END))
    assert_same_rows(
        *(
            daily_volume_forecast(df, TRAINING_END).drop("actual_count")
            for df in (events_df, training_df)
        )
    )


def test_forecast_uses_full_history_and_only_days_in_service(spark):
    day_offsets_by_carrier = {
        "new": range(1, 8),
        "newer": range(1, 4),
        "reset clock": [*range(1, 8), 8000],
        "gone": range(29, 36),
    }
    events = [
        event(f"s{shipment_index}", hours=24 * (21 - days_ago), carrier_id=carrier)
        for carrier, day_offsets in day_offsets_by_carrier.items()
        for days_ago in day_offsets
        for shipment_index in range(20)
    ]
    forecast_df = daily_volume_forecast(clean(spark, events), TRAINING_END)
    weekly_totals = dict(
        to_rows(forecast_df.groupBy("carrier_id").sum("forecast_count"))
    )
    assert 0 < weekly_totals.pop("gone") < 14
    assert weekly_totals == pytest.approx(dict.fromkeys(weekly_totals, 140))


def test_detects_outage_in_low_volume_feed(spark):
    events = [
        event(carrier_id="large", hours=hour, _ingested_at=at(hour))
        for hour in range(120)
    ] * 5
    events += [
        event(carrier_id="small", hours=hour, _ingested_at=at(hour))
        for hour in range(80)
    ]
    anomalies_df = (
        detect_feed_anomalies(make_raw_df(spark, events))
        .select("carrier_id", "load_hour", "anomaly")
        .dropna()
    )
    assert_same_rows(
        anomalies_df, [("small", at(hour), "OUTAGE") for hour in range(80, 120)]
    )


def test_prediction_falls_back_to_standard_sla_without_training_data(spark):
    events_df = clean(
        spark, [event("s1", "picked_up", 600), event("s1", "delivered", 610)]
    )
    assert_same_rows(
        shipments.predict_delivery_time(events_df, TRAINING_END), [("s1", 10.0, 48.0)]
    )


def test_detects_injected_feed_anomalies_without_false_positives(spark):
    # Three weeks of synthetic events with higher daytime volume and four incidents injected for one carrier.
    rng, events = random.Random(12), []
    incidents_by_hour = {
        **dict.fromkeys(range(100, 106), "OUTAGE"),
        200: "SURGE",
        300: "DELAYED",
        400: "BAD_ROWS",
    }
    for carrier in ("swift", "slow", "steady"):
        for hour in range(21 * 24):
            incident = incidents_by_hour.get(hour) if carrier == "swift" else None
            event_count = (
                rng.randint(8, 12)
                * (2 if 8 <= hour % 24 < 18 else 1)
                * {"OUTAGE": 0, "SURGE": 4}.get(incident, 1)
            )
            status, delay = "???" if incident == "BAD_ROWS" else "created", (
                9 if incident == "DELAYED" else 0
            )
            lineage = {"carrier_id": carrier, "_ingested_at": at(hour)}
            events += [
                event("s1", status, hour - delay - rng.random(), **lineage)
                for _ in range(event_count)
            ]
    events += [event(carrier_id="SWIFT", _ingested_at=at(5))] * 30
    anomalies_df = (
        detect_feed_anomalies(make_raw_df(spark, events))
        .select("carrier_id", "load_hour", "anomaly")
        .dropna()
    )
    assert_same_rows(
        anomalies_df,
        [("swift", at(hour), incident) for hour, incident in incidents_by_hour.items()],
    )
