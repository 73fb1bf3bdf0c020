"""Data quality audits of raw events and stored tables: nulls, misspellings, duplicates, stale data and their sources."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collate,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    lower,
    regexp_replace,
    struct,
    when,
)

from lastleg.analytics.cleaning import (
    CLEAN_COLUMNS,
    clean_events,
    has_required_fields,
    with_region,
)
from lastleg.analytics.performance import (
    OUTCOME_COUNTS,
    WEEKLY_KEY,
    count_weekly_outcomes,
)
from lastleg.analytics.sla import hours_until_sla, sla_status
from lastleg.analytics.state import get_latest_per_shipment
from lastleg.functions.statuses import has_status, normalize_status
from lastleg.functions.times import instant, is_valid_time
from lastleg.operators.joins import join_lookup, prefilter_by_keys
from lastleg.sources.scratch import materialize_counted
from lastleg.vocabulary import (
    EVENT_FIELDS,
    EVENT_TIME,
    INGESTED_AT,
    PROMISED_TIME,
    SOURCE_FILE,
    UNKNOWN,
)

# Carriers pad their values with spaces, tabs and non-breaking spaces.
_WHITE_SPACE = r"[ \t\u00a0]"


def null_audit(raw: DataFrame) -> DataFrame:
    """Count null IDs and unparseable timestamps before and after cleaning, in a single scan."""
    checks = _build_audit_conditions(
        *(
            ~is_valid_time(col(name))
            for name in ("event_timestamp", "estimated_delivery_ts")
        )
    )

    def audit_layer(layer: str, in_layer: Column) -> Column:
        return struct(
            lit(layer).alias("layer"),
            *(count_if(in_layer & col(name)).alias(name) for name in checks),
        )

    layers = array(
        audit_layer("bronze", lit(True)), audit_layer("clean", col("usable"))
    )
    return (
        raw.withColumns({**checks, "usable": has_required_fields()})
        .agg(layers.alias("layers"))
        .select(inline("layers"))
    )


def audit_stored_nulls(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Like :func:`null_audit`, but audit the stored clean table instead of deriving it from raw events."""
    checks = _build_audit_conditions(
        col(EVENT_TIME).isNull(), col(PROMISED_TIME).isNull()
    )
    return (
        null_audit(raw)
        .filter("layer = 'bronze'")
        .union(clean.agg(lit("clean"), *map(count_if, checks.values())))
    )


def audit_unknown_statuses(raw: DataFrame) -> DataFrame:
    """List the raw statuses that normalize to UNKNOWN per carrier, with counts and the time first seen."""
    return (
        clean_events(raw.withColumn("raw_status", col("status")))
        .filter(has_status(UNKNOWN))
        .groupBy("carrier_id", "raw_status")
        .agg(
            count("*").alias("event_count"),
            count_distinct("shipment_id").alias("shipment_count"),
            F.min(EVENT_TIME).alias("first_seen"),
        )
    )


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the duplicate non-null values of ``key`` with their ``row_count``."""
    return (
        df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def find_duplicate_event_ids(raw: DataFrame) -> DataFrame:
    """Find duplicate event IDs. A ``variant_count`` of 1 indicates a redelivery; more indicates a conflict.

    Duplicate IDs are identified first, so full events are shuffled and compared only for that small subset.
    """
    duplicate_ids, duplicate_count = materialize_counted(
        repeated_keys(raw, "event_id").select("event_id")
    )
    return (
        prefilter_by_keys(raw, duplicate_ids, duplicate_count)
        .join(duplicate_ids, "event_id", "left_semi")
        .groupBy("event_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct(SOURCE_FILE).alias("file_count"),
            count_distinct(struct(*EVENT_FIELDS[1:])).alias("variant_count"),
            F.min(INGESTED_AT).alias("first_ingested_at"),
            F.max(INGESTED_AT).alias("last_ingested_at"),
        )
    )


def layer_row_counts(raw: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Count rows, distinct keys and duplicate keys in the bronze, clean, state and monitor layers."""
    state = get_latest_per_shipment(clean_events(raw))
    is_monitored = sla_status(hours_until_sla(instant(as_of))).isNotNull()
    event_counts = _count_rows_and_keys(
        raw, "event_id", {"bronze": lit(True), "clean": has_required_fields()}
    )
    shipment_counts = _count_rows_and_keys(
        state, "shipment_id", {"state": lit(True), "sla_monitor": is_monitored}
    )
    return event_counts.unionByName(shipment_counts)


def count_stored_rows(
    bronze: DataFrame, clean: DataFrame, state: DataFrame, monitor: DataFrame
) -> DataFrame:
    """Like :func:`layer_row_counts`, but count the stored tables instead of deriving them from raw events."""
    layers = {"bronze": bronze, "clean": clean, "state": state, "sla_monitor": monitor}
    keys = ("event_id", "event_id", "shipment_id", "shipment_id")
    counts = (
        _count_rows_and_keys(layers[name], key, {name: lit(True)})
        for name, key in zip(layers, keys, strict=True)
    )
    return reduce(DataFrame.unionByName, counts)


def run_stored_table_checks(
    bronze: DataFrame, clean: DataFrame, state: DataFrame, weekly: DataFrame
) -> DataFrame:
    """Validate the stored tables, returning the table's ``row_count`` and a ``finding_count`` per ``check_name``.

    NULLS counts rows with no shipment ID or event time, and UNKNOWN counts rows with that status. MISSING and SURPLUS
    reconcile the clean table against cleaned bronze, including duplicates. REPEATED counts shipments with multiple rows.
    STALE counts weekly groups whose totals do not match the stored clean table.
    """
    clean = with_region(clean)
    has_null_key = col("shipment_id").isNull() | col(EVENT_TIME).isNull()
    stored_count = col("stored")
    count_diff = col("stored") - col("expected")
    clean_checks = {
        "CLEAN_NULLS": when(has_null_key, stored_count),
        "CLEAN_UNKNOWN": when(has_status(UNKNOWN), stored_count),
        "CLEAN_MISSING": when(count_diff < 0, -count_diff),
        "CLEAN_SURPLUS": when(count_diff > 0, count_diff),
    }
    events = _copies(clean, clean_events(with_region(bronze)), CLEAN_COLUMNS)
    shipments = state.groupBy("shipment_id").agg(
        count("*").alias("stored"), count_if(has_null_key).alias("nulls")
    )
    state_checks = {
        "STATE_NULLS": col("nulls"),
        "STATE_REPEATED": col("shipment_id").isNotNull() & (stored_count > 1),
    }
    counts = _copies(
        weekly, count_weekly_outcomes(clean), (*WEEKLY_KEY, *OUTCOME_COUNTS)
    )
    weeks = counts.groupBy(*WEEKLY_KEY).agg(
        F.sum(stored_count).alias("stored"), bool_or(count_diff != 0).alias("stale")
    )
    table_checks = (
        (events, clean_checks),
        (shipments, state_checks),
        (weeks, {"WEEKLY_STALE": col("stale")}),
    )
    return reduce(
        DataFrame.unionByName,
        (_findings(group_counts, checks) for group_counts, checks in table_checks),
    )


def source_file_quality(raw: DataFrame) -> DataFrame:
    """Count each source file's rows, and how many were rejected, incomplete or already seen in an earlier load."""
    is_valid = col("usable")
    file_stats = (
        raw.withColumn("usable", has_required_fields())
        .groupBy(SOURCE_FILE)
        .agg(
            F.min(INGESTED_AT).alias("ingested_at"),
            count("*").alias("row_count"),
            count_if(~is_valid).alias("rejected_count"),
            count_if(is_valid & (normalize_status(col("status")) == UNKNOWN)).alias(
                "unknown_status_count"
            ),
            count_if(is_valid & ~is_valid_time(col("estimated_delivery_ts"))).alias(
                "no_promise_count"
            ),
        )
    )
    # Pre-aggregate so that each event ID's window partition has at most one row per file.
    redelivered_counts = (
        raw.filter(has_required_fields())
        .groupBy("event_id", SOURCE_FILE, INGESTED_AT)
        .agg(count("*").alias("copies"))
        .withColumn(
            "first_arrival", F.min(INGESTED_AT).over(Window.partitionBy("event_id"))
        )
        .filter(col(INGESTED_AT) > col("first_arrival"))
        .groupBy(SOURCE_FILE)
        .agg(F.sum("copies").alias("redelivered_count"))
    )
    return file_stats.join(redelivered_counts, SOURCE_FILE, "left").fillna(
        0, "redelivered_count"
    )


def find_city_spelling_variants(raw: DataFrame) -> DataFrame:
    """Find city names that differ from the most frequent spelling only in case, padding or Unicode normalization.

    Lanes and service areas match on exact names, so they treat each variant as a separate city.
    """
    city_key = lower(
        regexp_replace(
            "spelling", rf"\A{_WHITE_SPACE}+|(?<!{_WHITE_SPACE}){_WHITE_SPACE}+\z", ""
        )
    )
    spellings = (
        raw.select(explode(array("origin_city", "destination_city")).alias("spelling"))
        .dropna()
        .groupBy("spelling")
        .agg(count("*").alias("mention_count"))
        .withColumn("city", collate(city_key, "UNICODE"))
    )
    canonical_spellings = spellings.groupBy("city").agg(
        F.min(struct(-col("mention_count"), "spelling"))["spelling"].alias(
            "usual_spelling"
        ),
        F.max("mention_count").alias("usual_mention_count"),
    )
    return (
        join_lookup(spellings, canonical_spellings, ["city"])
        .filter("spelling != usual_spelling")
        .drop("city")
    )


def _build_audit_conditions(
    event_time_missing: Column, promised_time_missing: Column
) -> dict[str, Column]:
    return {
        "row_count": lit(True),
        "null_event_ids": col("event_id").isNull(),
        "null_shipment_ids": col("shipment_id").isNull(),
        "null_timestamps": event_time_missing,
        "null_promised_times": promised_time_missing,
    }


def _copies(
    stored: DataFrame, expected: DataFrame, columns: tuple[str, ...]
) -> DataFrame:
    """Count the occurrences of each distinct row in ``stored`` and in ``expected``."""
    combined = stored.select(*columns, lit(True).alias("side")).union(
        expected.select(*columns, lit(False))
    )
    return combined.groupBy(*columns).agg(
        count_if("side").alias("stored"), count_if(~col("side")).alias("expected")
    )


def _findings(group_counts: DataFrame, checks: dict[str, Column]) -> DataFrame:
    def sum_or_zero(column: Column) -> Column:
        return coalesce(F.sum(column.cast("long")), lit(0))

    row_count = sum_or_zero(col("stored")).alias("row_count")
    results = (
        struct(
            lit(name).alias("check_name"),
            row_count,
            sum_or_zero(violations).alias("finding_count"),
        )
        for name, violations in checks.items()
    )
    return group_counts.agg(array(*results).alias("checks")).select(inline("checks"))


def _count_rows_and_keys(
    df: DataFrame, key: str, layer_filters: dict[str, Column]
) -> DataFrame:
    """Count rows and keys for several subsets of a table, sharing a single shuffle."""
    per_key = df.groupBy(key).agg(
        *(count_if(in_layer).alias(layer) for layer, in_layer in layer_filters.items())
    )

    def summarize_layer(layer: str) -> Column:
        return struct(
            lit(layer).alias("layer"),
            coalesce(F.sum(layer), lit(0)).alias("row_count"),
            count(when(col(layer) > 0, col(key))).alias("distinct_keys"),
            count(when(col(layer) > 1, col(key))).alias("repeated_keys"),
        )

    return per_key.agg(
        array(*map(summarize_layer, layer_filters)).alias("layers")
    ).select(inline("layers"))
