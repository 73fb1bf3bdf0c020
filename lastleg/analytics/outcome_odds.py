"""Per-carrier Markov chain model of status transitions, with delivered and undelivered as absorbing states."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    element_at,
    explode,
    get,
    lit,
    map_from_arrays,
    map_from_entries,
    max_by,
    pmod,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from lastleg.functions.statuses import first_time_of
from lastleg.functions.times import MINUTE, micros_between
from lastleg.operators.sequences import with_previous
from lastleg.session import get_shuffle_partitions
from lastleg.sources.scratch import materialize
from lastleg.vocabulary import DELIVERED, EVENT_TIME, KNOWN_STATUSES, UNKNOWN

_UNDELIVERED = "undelivered"
_TRANSIENT_STATUSES = [
    status for status in (*KNOWN_STATUSES, UNKNOWN) if status != DELIVERED
]


def compute_delivery_probabilities(timelines: DataFrame) -> DataFrame:
    """Compute the probability of eventual delivery and the expected steps to absorption per carrier and status.

    Given n(a, b) transitions from a to b and n(a) from a in total, the probabilities p and expected steps e satisfy
    n(a) p(a) - sum n(a, b) p(b) = n(a, DELIVERED) and n(a) e(a) - sum n(a, b) e(b) = n(a). Transition counts are
    aggregated to one row per carrier, and each carrier's six equations are then solved exactly within that row.
    """
    to_statuses = [*_TRANSIENT_STATUSES, DELIVERED]
    transition_counts = (
        _steps(timelines)
        .groupBy("carrier_id", "from_status")
        .agg(
            array(
                *(count_if(col("to_status") == to_status) for to_status in to_statuses),
                count("*"),
            ).alias("counts")
        )
        .groupBy("carrier_id")
        .agg(
            map_from_entries(collect_list(struct("from_status", "counts"))).alias(
                "counts"
            )
        )
    )
    num_transient = len(_TRANSIENT_STATUSES)

    def build_equation(status: Column, row_index: Column) -> Column:
        # A status with no outgoing transitions has no incoming ones either. Its equation only keeps the system non-singular.
        counts = coalesce(
            try_element_at("counts", status), lit([0] * len(to_statuses) + [1])
        )
        total = element_at(counts, -1)
        return transform(
            counts,
            lambda n, i: when(i >= num_transient, n)
            .when(i == row_index, total - n)
            .otherwise(-n)
            * 1.0,
        )

    solutions = map_from_arrays(
        lit(_TRANSIENT_STATUSES), _solve_linear_system("system", num_transient)
    )
    return (
        transition_counts.withColumn(
            "system", transform(lit(_TRANSIENT_STATUSES), build_equation)
        )
        .select("*", explode(solutions).alias("status", "solution"))
        .select(
            "carrier_id",
            "status",
            element_at(try_element_at("counts", "status"), -1).alias("step_count"),
            col("solution")[num_transient].alias("delivery_probability"),
            col("solution")[num_transient + 1].alias("expected_steps"),
        )
        .filter(col("step_count").isNotNull())
    )


def _steps(timelines: DataFrame) -> DataFrame:
    """Return each shipment's transitions up to first delivery or the undelivered state, attributed to its last carrier."""
    # A shipment can only be a hot key if its scans are closely spaced, so only those scans are salted.
    is_rapid_scan = micros_between(f"previous.{EVENT_TIME}", EVENT_TIME) < MINUTE
    salt = when(
        is_rapid_scan,
        pmod(F.hash(EVENT_TIME), get_shuffle_partitions(timelines.sparkSession)),
    ).otherwise(0)
    lagged = with_previous(
        timelines, ["shipment_id"], EVENT_TIME, ["status", EVENT_TIME]
    )
    salted = materialize(
        lagged.withColumns(
            {"salt": salt, "previous": col("previous").dropFields(EVENT_TIME)}
        )
    )
    shipments = materialize(
        salted.groupBy("shipment_id").agg(
            max_by(struct("carrier_id", "status"), EVENT_TIME).alias("last"),
            first_time_of(DELIVERED).alias("delivered_at"),
            collect_set("salt").alias("salts"),
        )
    )
    is_undelivered = col("delivered_at").isNull()
    observed_transitions = (
        salted.filter(col("previous").isNotNull())
        .join(shipments.withColumn("salt", explode("salts")), ["shipment_id", "salt"])
        .filter(is_undelivered | (col(EVENT_TIME) <= col("delivered_at")))
        .select("last.carrier_id", "previous.status", "status")
    )
    undelivered_transitions = shipments.filter(is_undelivered).select(
        "last.carrier_id", "last.status", lit(_UNDELIVERED)
    )
    return observed_transitions.union(undelivered_transitions).toDF(
        "carrier_id", "from_status", "to_status"
    )


def _solve_linear_system(matrix_column: str, num_equations: int) -> Column:
    """Apply Gauss-Jordan elimination to an augmented matrix (array of rows). The chain is absorbing, so no pivot is zero."""

    def eliminate(matrix: Column, pivot_index: Column) -> Column:
        pivot_row = get(matrix, pivot_index)
        pivot = get(pivot_row, pivot_index)

        def reduce_row(row: Column, row_index: Column) -> Column:
            return zip_with(
                row,
                pivot_row,
                lambda x, y: when(row_index == pivot_index, x / pivot).otherwise(
                    x - get(row, pivot_index) * y / pivot
                ),
            )

        return transform(matrix, reduce_row)

    return aggregate(
        lit(list(range(num_equations))),
        col(matrix_column).cast("array<array<double>>"),
        eliminate,
    )
