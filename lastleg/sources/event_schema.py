"""Schema inference and storage for landed events, with schema evolution as carriers add fields."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_except,
    col,
    count,
    every,
    explode,
    from_json,
    json_object_keys,
    lit,
    nullif,
    size,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from lastleg.analytics.landed_lines import count_field_types, has_valid_weight_type
from lastleg.functions.json_lines import (
    STRICT_JSON,
    has_no_trailing_content,
    parse_object_members,
)
from lastleg.sources.folders import Journal, Location
from lastleg.vocabulary import EVENT_FIELDS, EVENT_TIME, PROMISED_TIME, RESCUED_LINE

# Fields with a fixed type that overrides inference.
TYPE_HINTS = {"weight_kg": "float", "event_id": "string", "shipment_id": "string"}

# Placeholder type for a field that has only been null so far. It is read as a string and can still widen to any type.
_UNKNOWN_TYPE = "null"

# Objects and arrays are stored as JSON strings, so their nested schema is free to change.
_COLUMN_TYPES = {
    "string": StringType(),
    "bigint": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "struct": StringType(),
    "array": StringType(),
}


def infer_field_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest ``data_type`` for each ``field_name`` in ``line_text`` from its non-null values, if any."""
    json_type = nullif("value_kind", lit("null"))
    data_type = (
        when(count(json_type) == 0, _UNKNOWN_TYPE)
        .when(every(json_type == "integer"), "bigint")
        .when(every(json_type.isin("integer", "number")), "double")
        .when(every(json_type == "boolean"), "boolean")
        .when(every(json_type == "object"), "struct")
        .when(every(json_type == "array"), "array")
        .otherwise("string")
    )
    return (
        count_field_types(lines).groupBy("field_name").agg(data_type.alias("data_type"))
    )


class SchemaStore:
    """Stores the name and type of every field seen so far. Fields are only added, and types only widen.

    A hinted field is stored as its hinted type. Other fields are stored as raw strings and cast on read, so their
    types can widen from bigint to double to string, and no value depends on the order in which files arrive.
    """

    def __init__(self, folder: Location, hints: Mapping[str, str] = TYPE_HINTS):
        if unsupported_types := set(hints.values()) - set(_COLUMN_TYPES):
            raise ValueError(
                f"cannot hint at {sorted(unsupported_types)}; the types are {list(_COLUMN_TYPES)}"
            )
        self.hints = dict(hints)
        self._revisions = Journal(folder)

    def load(self) -> dict[str, str]:
        """Return the stored fields in column order, or an empty dict before the first :meth:`widen`."""
        fields, _ = self._load(self._revisions.newest_number())
        return {
            name: "string" if data_type == _UNKNOWN_TYPE else data_type
            for name, data_type in fields.items()
        }

    def widen(self, lines: DataFrame) -> dict[str, str]:
        """Evolve the schema to fit ``lines``, and return all fields with their storage types."""
        revision = self._revisions.newest_number()
        stored_fields, hinted_names = self._load(revision)
        new_hints = {
            name: data_type
            for name, data_type in self.hints.items()
            if name not in stored_fields
        }
        fields, hinted_names = stored_fields | new_hints, [*hinted_names, *new_hints]
        if stored_fields:
            # Listing a line's keys is much cheaper than inferring its types, and most fields cannot widen further.
            fixed_type_names = [
                name for name in EVENT_FIELDS if fields.get(name) == "string"
            ] + hinted_names
            lines = lines.filter(
                size(array_except(json_object_keys("line_text"), lit(fixed_type_names)))
                > 0
            )
        for name, data_type in sorted(infer_field_types(lines).collect()):
            if name not in hinted_names:
                fields[name] = _common_type(fields.get(name, _UNKNOWN_TYPE), data_type)
        if fields != stored_fields:
            self._revisions.write(
                revision + 1, {"fields": fields, "hinted": hinted_names}
            )
        return {
            name: data_type if name in hinted_names else "string"
            for name, data_type in fields.items()
        }

    def typed(self, events: DataFrame) -> DataFrame:
        """Cast the extra (non-standard) fields of stored events to their current inferred types."""
        fields = self.load()
        types = {
            name: _COLUMN_TYPES[data_type]
            for name, data_type in zip(
                column_names(fields), fields.values(), strict=True
            )
        }
        extra_columns = [
            name
            for name in events.columns
            if name in types and name not in EVENT_FIELDS
        ]
        casts = {
            name: col(name).cast(types[name])
            for name in extra_columns
            if types[name] != StringType()
        }
        return events.withColumns(casts) if casts else events

    def describe(self) -> DataFrame:
        """Return the stored fields as rows of field_name, data_type and hinted."""
        revision = self._revisions.newest_number()
        return (
            self._revisions.as_rows(
                "fields map<string,string>, hinted array<string>",
                [revision] if revision else [],
            )
            .select(explode("fields").alias("field_name", "data_type"), "hinted")
            .replace(_UNKNOWN_TYPE, "string", "data_type")
            .withColumn("hinted", array_contains("hinted", col("field_name")))
        )

    def _load(self, revision: int) -> tuple[dict[str, str], list[str]]:
        record = self._revisions.read(revision) if revision else {"fields": {}}
        # A record without a "hinted" key belongs to a table that stores every field as its recorded type.
        return record["fields"], record.get("hinted", list(record["fields"]))


def _common_type(left: str, right: str) -> str:
    types = {left, right} - {_UNKNOWN_TYPE}
    if len(types) < 2:
        return types.pop() if types else _UNKNOWN_TYPE
    return "double" if types == {"bigint", "double"} else "string"


def parse_lines(lines: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Replace ``line_text`` with one parsed column per field. Malformed lines never raise an error or get dropped.

    A value that does not match its column type becomes null, and a line that is not a single JSON object
    becomes all nulls. In both cases the raw line is preserved in ``_rescued_line``.
    """
    names = [*column_names(fields), RESCUED_LINE]
    # Standard fields default to strings, even if the first files happened to contain only numeric values.
    types = [
        _COLUMN_TYPES[
            TYPE_HINTS.get(name, "string") if name in EVENT_FIELDS else data_type
        ]
        for name, data_type in fields.items()
    ] + [StringType()]
    corrupt_record_column = "_" * (max(map(len, fields), default=0) + 1)
    source_schema = StructType(
        list(map(StructField, [*fields, corrupt_record_column], types))
    )
    storage_schema = StructType(list(map(StructField, names, types)))

    line = col("line_text")
    parsed = from_json(
        line,
        source_schema,
        {**STRICT_JSON, "columnNameOfCorruptRecord": corrupt_record_column},
    ).cast(storage_schema)
    event = col("_event")
    is_malformed = event.isNull() | event[RESCUED_LINE].isNotNull()

    # Spark returns partial results for malformed lines, even after a syntax error. Only those lines are revalidated.
    members = parse_object_members(line)
    partial_event = event
    if "weight_kg" in fields:
        partial_event = event.withField(
            "weight_kg", when(has_valid_weight_type(members), event["weight_kg"])
        )
    validated_event = when(~is_malformed, event).when(
        members.isNotNull(), partial_event
    )
    return (
        lines.select(when(has_no_trailing_content(line), parsed).alias("_event"), "*")
        .withColumn("_event", validated_event)
        .select("_event.*", "*")
        .withColumn(RESCUED_LINE, when(is_malformed, line))
        .drop("_event", "line_text")
    )


def column_names(fields: Mapping[str, str]) -> list[str]:
    """Return a unique, sanitized column name for each field. Adding fields never renames an existing column.

    JSON allows any name, but Spark is case-insensitive and treats dots as nested paths. The pipeline
    layers also add their own columns, most of them with a leading underscore.
    """
    reserved_names = {*EVENT_FIELDS, EVENT_TIME, PROMISED_TIME, "line_text", "reason"}
    names = []
    for field in fields:
        name = field
        if field not in EVENT_FIELDS:
            name = re.sub(r"\W", "_", field)
            name = name if name[:1].isalnum() else f"field{name}"
            while name.casefold() in reserved_names:
                name += "_"
        reserved_names.add(name.casefold())
        names.append(name)
    return names
