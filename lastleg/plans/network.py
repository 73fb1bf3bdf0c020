"""Jobs that analyze lanes, routes and service areas."""

from pyspark.sql import DataFrame, SparkSession

from lastleg.analytics import estimates, network
from lastleg.plans import inputs


def lane_transit_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact transit-time statistics per origin, destination and service level."""
    return network.compute_lane_transit_times(
        network.transit_times(inputs.read_events(spark, data_dir))
    )


def approx_transit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail transit times per carrier and service level."""
    return estimates.estimate_transit_quantiles(
        network.transit_times(inputs.read_events(spark, data_dir), "service_level")
    )


def fastest_relay_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fastest route between each pair of cities, showing where a multi-hop route beats the direct lane."""
    return network.find_fastest_routes(
        network.transit_times(inputs.read_events(spark, data_dir))
    )


def carrier_service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each carrier's cities into the connected components of its shipment network."""
    return network.find_service_areas(
        inputs.current_state(spark, data_dir, "destination_city")
    )
