"""Schema drift detection: differences between queued records and the message schema that parsing silently ignores."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    count,
    from_json,
    inline,
    lit,
    map_entries,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    substring,
    to_date,
    transform,
    when,
)

from postroom.functions.arrays import with_column_evaluated_once
from postroom.functions.json_text import with_json_object
from postroom.schemas import MESSAGE
from postroom.sources.folders import materialize

_DECLARED_TYPES = {
    name: "array" if data_type.startswith("array") else "string"
    for name, data_type in MESSAGE.items()
}
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'


def _typed_members(json_text: Column) -> Column:
    """Return (field, json_type) for each top-level member of a valid JSON object, preserving order and duplicates.

    "1" and 1 are indistinguishable when parsed as strings, so every string, including keys, is first prefixed with `s`.
    """
    entries = map_entries(
        from_json(
            regexp_replace(json_text, _JSON_STRING, '"s$1"'), "map<string, string>"
        )
    )

    def infer_member_type(entry: Column) -> Column:
        first_char = substring(entry["value"], 1, 1)
        json_type = when(entry["value"].isNull(), "null")
        for prefixes, type_name in {
            "s": "string",
            "[": "array",
            "{": "object",
            "tf": "boolean",
        }.items():
            json_type = json_type.when(first_char.isin(*prefixes), type_name)
        return struct(
            substr(entry["key"], lit(2)).alias("field"),
            json_type.otherwise("number").alias("json_type"),
        )

    return transform(entries, infer_member_type)


def _deduplicate_members(members: Column) -> Column:
    names = members["field"]
    reversed_names = reverse(names)
    last_occurrences = F.filter(
        reverse(members),
        lambda member, i: array_position(reversed_names, member["field"]) == i + 1,
    )
    return when(size(array_distinct(names)) == size(names), members).otherwise(
        last_occurrences
    )


def schema_drift(records: DataFrame) -> DataFrame:
    """Count well-formed records per day, field and JSON type, with the first-seen time and schema status.

    A declared field missing from a record has the type `absent`. For duplicate keys, the last occurrence is used.
    `status` is `unknown` for undeclared fields, and otherwise `missing`, `ok` or `retyped`.
    """
    valid_records = with_json_object(
        records, "read", col("record_json"), {"message_id": "string"}
    ).dropna(subset="read")
    typed_records = with_column_evaluated_once(
        valid_records, "members", _typed_members(col("record_json"))
    )
    missing_fields = array_except(lit(list(_DECLARED_TYPES)), "members.field")
    absent = transform(
        missing_fields,
        lambda name: struct(name.alias("field"), lit("absent").alias("json_type")),
    )
    field_types = typed_records.select(
        "enqueued_at", inline(concat(_deduplicate_members(col("members")), absent))
    )
    groups = field_types.groupBy(
        to_date("enqueued_at").alias("queue_date"), "field", "json_type"
    )
    counts = materialize(
        groups.agg(
            count("*").alias("record_count"), F.min("enqueued_at").alias("first")
        ),
        "drift",
    )

    # Each record is counted exactly once per declared field, so any one field gives the daily total.
    field = col("field")
    json_type = col("json_type")
    totals = (
        counts.filter(field == "message_id")
        .groupBy("queue_date")
        .agg(F.sum("record_count").alias("total"))
    )
    declared_type = coalesce(
        *[when(field == name, type_name) for name, type_name in _DECLARED_TYPES.items()]
    )
    status = when(declared_type.isNull(), "unknown").when(
        json_type.isin("null", "absent"), "missing"
    )
    return counts.join(totals, "queue_date").select(
        *counts.drop("first").columns,
        (col("record_count") / col("total")).alias("share"),
        F.min("first")
        .over(Window.partitionBy("field", "json_type"))
        .alias("first_seen"),
        status.when(json_type == declared_type, "ok")
        .otherwise("retyped")
        .alias("status"),
    )
