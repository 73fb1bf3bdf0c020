"""Jobs that report carrier delivery performance."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from lastleg.analytics import estimates, performance
from lastleg.analytics.performance import WEEKLY_KEY
from lastleg.functions.times import instant, to_micros
from lastleg.gold import PerformanceTable
from lastleg.operators.joins import join_lookup
from lastleg.plans import inputs
from lastleg.plans.inputs import CUTOFF, REPORT_CLOCK
from lastleg.sources.scratch import resolve_output_folder, create_scratch_folder
from lastleg.sources.tables import BatchId, Table
from lastleg.vocabulary import INGESTED_AT


def carrier_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the gold table of weekly delivery success per carrier and service level."""
    table = PerformanceTable(
        resolve_output_folder(spark, output_dir) / "carrier_performance"
    )
    table.rebuild(inputs.read_events(spark, data_dir))
    return table.read().orderBy(*WEEKLY_KEY)


def carrier_performance_refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Build the weekly table as of the cutoff, refresh it incrementally, and label rows inserted, updated or unchanged."""
    events = inputs.read_events(spark, data_dir)
    is_new = col(INGESTED_AT) > instant(cutoff)
    table = PerformanceTable(create_scratch_folder(spark, "carrier-performance"))
    table.rebuild(events.filter(~is_new))
    totals_before = table.read().select(
        *WEEKLY_KEY, col("total_completed").alias("total_before")
    )
    table.add(events.filter(is_new), BatchId("ingested-after", to_micros(cutoff)))

    completed_delta = col("total_completed") - col("total_before")
    action = (
        when(completed_delta.isNull(), "inserted")
        .when(completed_delta == 0, "unchanged")
        .otherwise("updated")
    )
    return (
        join_lookup(table.read(), totals_before, WEEKLY_KEY)
        .withColumn("refresh_action", action)
        .drop("total_before")
    )


def redelivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of duplicate events on each row of the weekly table, which does not deduplicate them."""
    return performance.redelivery_impact(inputs.read_events(spark, data_dir))


def carrier_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers by weekly delivery success, and compare each week with the carrier's previous weeks."""
    return performance.compute_weekly_trend(
        performance.count_weekly_outcomes(inputs.read_events(spark, data_dir))
    )


def regional_performance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery success by region and carrier, with subtotals and a grand total."""
    return performance.build_regional_rollup(inputs.read_events(spark, data_dir))


def on_time_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of shipments delivered by their promised time, per week, carrier and service level."""
    return performance.summarize_on_time_delivery(inputs.read_events(spark, data_dir))


def first_attempt_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per carrier how many shipments are delivered on the first attempt, later, or not at all."""
    return performance.summarize_first_attempt_success(
        inputs.read_events(spark, data_dir)
    )


def customer_scorecard(
    spark: SparkSession, data_dir: str, clock: datetime | None = REPORT_CLOCK
) -> DataFrame:
    """Summarize each customer's shipment statuses and identify their primary carrier."""
    return performance.build_customer_scorecard(
        inputs.current_state(spark, data_dir), clock
    )


def approx_weekly_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store weekly sketches per carrier, and estimate distinct shipment and customer counts from them."""
    sketch_table = Table(resolve_output_folder(spark, output_dir) / "reach_summaries")
    sketch_table.replace(estimates.reach_summaries(inputs.read_events(spark, data_dir)))
    return estimates.estimate_weekly_distinct_counts(sketch_table.read())
