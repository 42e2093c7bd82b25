"""Strict JSON parsing for queue messages and model responses."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    schema_of_variant,
    when,
)

from postroom.functions.arrays import with_column_evaluated_once
from postroom.schemas import Schema, to_ddl

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# The key is random so that input text cannot forge the sentinel.
_SENTINEL_KEY = f"seal_{uuid.uuid4().hex}"


def with_json_object(
    df: DataFrame, col_name: str, text: Column, schema: Schema
) -> DataFrame:
    """Parse `text` into the struct column `col_name`, which is null unless the text is exactly one complete JSON object.

    `from_json` ignores anything after the first value, so the text is wrapped in an array and followed by a sentinel.
    The sentinel is the second element only if the text is a single value that does not close the enclosing array.
    Declare a field as `variant` in `schema` to check its JSON type afterwards.
    """
    envelope = from_json(
        concat(
            lit(f'{{"{_SENTINEL_KEY}":['), text, lit(f',{{"{_SENTINEL_KEY}":true}}]}}')
        ),
        f"{_SENTINEL_KEY} array<struct<{to_ddl({**schema, _SENTINEL_KEY: 'boolean'})}>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    elements = col(col_name)[_SENTINEL_KEY]
    is_single_object = (
        col(col_name)["corrupt"].isNull() & get(elements, 1)[_SENTINEL_KEY]
    )
    parsed = when(is_single_object, get(elements, 0).dropFields(_SENTINEL_KEY))
    return with_column_evaluated_once(df, col_name, envelope).withColumn(
        col_name, parsed
    )


def is_json_null(field: Column) -> Column:
    """Check whether a variant field is missing or JSON null."""
    return field.isNull() | is_variant_null(field)


def json_string(field: Column) -> Column:
    """Return a variant field's value if it is a string, else null."""
    return when(schema_of_variant(field) == "STRING", field.try_cast("string"))


def json_boolean(field: Column) -> Column:
    """Return a variant field's value if it is a boolean, else null."""
    return when(schema_of_variant(field) == "BOOLEAN", field.try_cast("boolean"))


def json_number(field: Column) -> Column:
    """Return a variant field's value if it is a number, else null."""
    return when(
        ~schema_of_variant(field).isin("STRING", "BOOLEAN"), field.try_cast("double")
    )
