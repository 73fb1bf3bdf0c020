"""Hourly baselines and anomaly detection for carrier feeds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lead,
    lit,
    log1p,
    median,
    percentile_approx,
    pmod,
    sequence,
    sqrt,
    timestamp_micros,
    try_divide,
    when,
)

from lastleg.analytics.cleaning import has_required_fields
from lastleg.functions.statuses import normalize_status
from lastleg.functions.times import (
    HOUR,
    MINUTE,
    WEEK,
    micros_between,
    parse_time,
    period_number,
)
from lastleg.sources.scratch import materialize
from lastleg.vocabulary import INGESTED_AT, UNKNOWN

# An hour is anomalous if it is more than this many robust standard deviations from the baseline.
ANOMALY_SCORE_THRESHOLD = 4.0

# A gap counts as an outage if it is as unlikely as missing this many independent rows (about 1 in 160,000).
OUTAGE_ROW_THRESHOLD = 12

_MEDIAN_ACCURACY = 1000
_MAD_SCALE_FACTOR = 1.4826


def detect_feed_anomalies(raw_events: DataFrame) -> DataFrame:
    """Return scores and a nullable ``anomaly`` label per carrier and load hour, from the carrier's first load on.

    Expected volume is the carrier's share of the median total across all feeds for that hour of the
    week. Delay and the share of bad rows (missing required fields or unknown status) are compared with
    the carrier's own baseline. Medians keep incidents from skewing the baselines. All windows run
    over hourly totals, so their size depends on the time span rather than the event volume.

    Feeds of any size are scored, but scores shrink towards zero for feeds with little history.
    """
    hourly_totals = _fill_missing_hours(
        materialize(_aggregate_hourly_totals(raw_events))
    ).withColumn("hour_of_week", pmod("hour", WEEK // HOUR))
    weekly_seasonality = (
        hourly_totals.groupBy("hour_of_week", "hour")
        .agg(F.sum("row_count").alias("total"))
        .groupBy("hour_of_week")
        .agg(median("total").alias("usual_total"))
    )
    carrier_window = Window.partitionBy("carrier_id")
    row_count = col("row_count")
    delay = col("delay_minutes")
    volume_share = try_divide(
        F.sum(row_count).over(carrier_window), F.sum("usual_total").over(carrier_window)
    )
    baselines = hourly_totals.join(
        broadcast(weekly_seasonality), "hour_of_week"
    ).withColumns(
        {
            "expected_rows": col("usual_total") * coalesce(volume_share, lit(0)),
            "usual_delay_minutes": median(delay).over(carrier_window),
            "usual_bad_share": F.sum("bad_count").over(carrier_window)
            / F.sum(row_count).over(carrier_window),
        }
    )
    # Discount one row, since a single late row is not evidence of a feed-wide delay.
    effective_sample_size = greatest(row_count - 1, lit(0))
    raw_scores = {
        "volume_score": _poisson_z_score(row_count, col("expected_rows")),
        "delay_score": (_log_hours(delay) - _log_hours(col("usual_delay_minutes")))
        * sqrt(effective_sample_size),
        "bad_share_score": _poisson_z_score(
            col("bad_count"), row_count * col("usual_bad_share")
        ),
    }
    active_hours = count_if(row_count > 0).over(carrier_window)
    shrinkage = sqrt(1 - 1 / active_hours)
    scores = {
        name: shrinkage
        * col(name)
        / greatest(_MAD_SCALE_FACTOR * median(F.abs(name)).over(carrier_window), lit(1))
        for name in raw_scores
    }
    missed_rows = F.sum(when(row_count == 0, col("expected_rows"))).over(
        Window.partitionBy("carrier_id", "last_heard")
    )
    # Model the gap as negative binomial, since the rate is estimated from a limited number of hours.
    neg_log_likelihood = active_hours * log1p(missed_rows / active_hours)
    anomaly = (
        when((row_count == 0) & (neg_log_likelihood >= OUTAGE_ROW_THRESHOLD), "OUTAGE")
        .when(col("volume_score") > ANOMALY_SCORE_THRESHOLD, "SURGE")
        .when(col("volume_score") < -ANOMALY_SCORE_THRESHOLD, "LOW_VOLUME")
        .when(col("delay_score") > ANOMALY_SCORE_THRESHOLD, "DELAYED")
        .when(col("bad_share_score") > ANOMALY_SCORE_THRESHOLD, "BAD_ROWS")
    )
    return (
        baselines.withColumns(raw_scores)
        .withColumns(scores)
        .select(
            "carrier_id",
            timestamp_micros(col("hour") * HOUR).alias("load_hour"),
            row_count,
            "expected_rows",
            delay,
            "usual_delay_minutes",
            try_divide("bad_count", row_count).alias("bad_share"),
            "usual_bad_share",
            *scores,
            anomaly.alias("anomaly"),
        )
    )


def _aggregate_hourly_totals(raw_events: DataFrame) -> DataFrame:
    delay = micros_between(parse_time(col("event_timestamp")), INGESTED_AT) / MINUTE
    return raw_events.groupBy(
        "carrier_id", period_number(INGESTED_AT, HOUR).alias("last_heard")
    ).agg(
        F.count("*").alias("row_count"),
        count_if(
            ~has_required_fields() | (normalize_status(col("status")) == UNKNOWN)
        ).alias("bad_count"),
        percentile_approx(delay, 0.5, _MEDIAN_ACCURACY).alias("delay_minutes"),
    )


def _fill_missing_hours(totals: DataFrame) -> DataFrame:
    """Add zero-count rows for each carrier's missing hours, up to the latest load hour across all feeds."""
    next_active_hour = lead("last_heard").over(
        Window.partitionBy("carrier_id").orderBy("last_heard")
    )
    has_data = col("hour") == col("last_heard")
    return (
        totals.withColumn(
            "through",
            coalesce(next_active_hour - 1, totals.agg(F.max("last_heard")).scalar()),
        )
        .withColumn("hour", explode(sequence("last_heard", "through")))
        .withColumns(
            {
                name: when(has_data, col(name))
                for name in ("row_count", "bad_count", "delay_minutes")
            }
        )
        .fillna(0, ["row_count", "bad_count"])
    )


def _poisson_z_score(count: Column, expected: Column) -> Column:
    """Return the z-score of a Poisson count using the Anscombe transform."""
    return 2 * (sqrt(count + 3 / 8) - sqrt(expected + 3 / 8))


def _log_hours(minutes: Column) -> Column:
    return asinh(minutes / 60)
