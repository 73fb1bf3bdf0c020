"""Jobs that train models on the history before a given date and predict later outcomes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lastleg.models import shipments, volume
from lastleg.plans import inputs
from lastleg.plans.inputs import REPORT_CLOCK, TRAINING_END


def late_delivery_model(
    spark: SparkSession,
    data_dir: str,
    split: datetime = TRAINING_END,
    clock: datetime | None = REPORT_CLOCK,
) -> DataFrame:
    """Predict at pickup which shipments will miss their promised time."""
    return shipments.predict_late_delivery(
        inputs.read_events(spark, data_dir), split, clock
    )


def open_shipment_risk(
    spark: SparkSession, data_dir: str, clock: datetime | None = REPORT_CLOCK
) -> DataFrame:
    """Predict the late-delivery probability of each open shipment that is not yet due, to allow early intervention."""
    return shipments.predict_open_shipment_risk(
        inputs.read_events(spark, data_dir), clock
    )


def delivery_time_model(
    spark: SparkSession, data_dir: str, split: datetime = TRAINING_END
) -> DataFrame:
    """Predict at pickup how many hours delivery will take."""
    return shipments.predict_delivery_time(inputs.read_events(spark, data_dir), split)


def failed_attempt_model(
    spark: SparkSession, data_dir: str, split: datetime = TRAINING_END
) -> DataFrame:
    """Predict at dispatch whether the first delivery attempt will fail."""
    return shipments.predict_failed_attempt(inputs.read_events(spark, data_dir), split)


def daily_volume_forecast(
    spark: SparkSession, data_dir: str, split: datetime = TRAINING_END
) -> DataFrame:
    """Forecast each carrier's daily volume of new shipments over a one-week horizon."""
    return volume.daily_volume_forecast(inputs.read_events(spark, data_dir), split)
