"""Profiling of landed JSON lines: field types, schema drift and malformed records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    count_distinct,
    explode,
    map_entries,
    posexplode_outer,
    size,
    transform,
    transform_values,
    when,
)

from lastleg.functions.json_lines import (
    is_blank,
    get_last_member_value,
    parse_object_members,
    value_kind,
)


def count_field_types(lines: DataFrame, *group_columns: str) -> DataFrame:
    """Return the ``field_name`` and ``value_kind`` pairs in ``line_text``, with a partial ``line_count`` to be summed.

    Lines are counted by schema before their fields are exploded. If a line has duplicate keys,
    the last value is used.
    """
    # A second reference to the members would re-parse each line, as would the filter that a non-outer explode adds.
    field_types = transform_values(
        parse_object_members(col("line_text")), lambda _, value: value_kind(value)
    )
    schema_counts = lines.groupBy(
        *group_columns, map_entries(field_types).alias("shape")
    ).agg(count("*").alias("line_count"))
    subsequent_keys = F.slice("shape.key", col("position") + 2, size("shape"))
    return (
        schema_counts.select("*", posexplode_outer("shape").alias("position", "field"))
        .filter(~array_contains(subsequent_keys, col("field.key")))
        .select(*group_columns, "field.*", "line_count")
        .toDF(*group_columns, "field_name", "value_kind", "line_count")
    )


def summarize_schema_drift(lines: DataFrame) -> DataFrame:
    """Return line and file counts and the first and last landing times per field and JSON type."""
    return (
        count_field_types(lines, "batch_id", "landed_at")
        .replace("integer", "number", "value_kind")
        .groupBy("field_name", "value_kind")
        .agg(
            F.sum("line_count").alias("line_count"),
            count_distinct("batch_id").alias("file_count"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


def has_valid_weight_type(members: Column) -> Column:
    """Check that a line's ``weight_kg`` member is numeric, null or missing."""
    return value_kind(get_last_member_value(members, "weight_kg")).isin(
        "null", "integer", "number"
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that cannot be fully parsed, with their ``problem``: NOT_AN_OBJECT or BAD_WEIGHT."""

    def classify_error(members: Column) -> Column:
        return when(members.isNull(), "NOT_AN_OBJECT").when(
            ~has_valid_weight_type(members), "BAD_WEIGHT"
        )

    # Filtering on a plain column would re-parse the line for every reference to its members.
    errors = array_compact(
        transform(array(parse_object_members(col("line_text"))), classify_error)
    )
    return lines.filter(~is_blank(col("line_text"))).withColumn(
        "problem", explode(errors)
    )
