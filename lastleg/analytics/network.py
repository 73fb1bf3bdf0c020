"""Transport network analytics derived from shipments: transit times, multi-hop routes and service areas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from lastleg.functions.precedence import latest_event
from lastleg.functions.statuses import first_time_of
from lastleg.functions.times import HOUR, micros_between
from lastleg.operators.graphs import connected_components, shortest_paths
from lastleg.operators.joins import join_lookup
from lastleg.operators.quantiles import exact_quantiles
from lastleg.sources.scratch import materialize
from lastleg.vocabulary import DELIVERED, PICKED_UP

_LANE_KEY = ["origin_city", "destination_city"]


def transit_times(
    events: DataFrame, last_column: str = "destination_city"
) -> DataFrame:
    """Compute each delivered shipment's ``transit`` time from first pickup to first delivery, in microseconds.

    The result includes the shipment's state columns up to ``last_column``. Shipments with no
    pickup, or delivered before pickup, are excluded.
    """
    transit_micros = micros_between(first_time_of(PICKED_UP), first_time_of(DELIVERED))
    shipments = events.groupBy("shipment_id").agg(
        latest_event(last_column).alias("latest"), transit_micros.alias("transit")
    )
    return shipments.filter("transit >= 0").select("shipment_id", "latest.*", "transit")


def compute_lane_transit_times(transits: DataFrame) -> DataFrame:
    """Compute the exact median, p90 and maximum transit hours per lane and service level."""
    group_key = [*_LANE_KEY, "service_level"]
    quantiles = {"median_hours": 0.5, "p90_hours": 0.9, "max_hours": 1}
    return exact_quantiles(transits, group_key, "transit", quantiles).select(
        *group_key,
        col("value_count").alias("shipment_count"),
        *((col(name) / HOUR).alias(name) for name in quantiles)
    )


def find_fastest_routes(transits: DataFrame) -> DataFrame:
    """Compute the shortest-path and direct-lane transit hours for each pair of connected cities.

    Each lane is weighted by its median transit time. Weights are summed in microseconds to keep the totals exact.
    """
    medians = exact_quantiles(
        transits.filter("origin_city != destination_city"),
        _LANE_KEY,
        "transit",
        {"cost": 0.5},
    )
    lanes = materialize(
        medians.select(*_LANE_KEY, "cost").toDF("source", "target", "cost")
    )
    return (
        shortest_paths(lanes)
        .join(lanes.withColumnRenamed("cost", "direct"), ["source", "target"], "left")
        .select("source", "target", col("cost") / HOUR, col("direct") / HOUR)
        .toDF(*_LANE_KEY, "best_hours", "direct_hours")
    )


def find_service_areas(state: DataFrame) -> DataFrame:
    """Group each carrier's cities into connected components of its lanes, each named after the city that sorts first."""
    edges = (
        state.select("carrier_id", *_LANE_KEY)
        .toDF("carrier_id", "source", "target")
        .dropna()
    )
    cities = connected_components(edges, ["carrier_id"])
    area_key = ["carrier_id", "component"]
    areas = cities.groupBy(*area_key).agg(
        F.min("node").alias("area"), count("*").alias("area_size")
    )
    return join_lookup(cities, areas, area_key).select(
        "carrier_id", col("node").alias("city"), "area", "area_size"
    )
