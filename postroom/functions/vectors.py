"""Column expressions for embedding vectors and their JSON array representation, e.g. [0.5,-0.25]."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_size,
    coalesce,
    from_json,
    get,
    lit,
    size,
    to_json,
    when,
)

from postroom.functions.text import is_non_empty
from postroom.schemas import VECTOR


def is_non_empty_vector(vector: Column | str) -> Column:
    """Check whether the vector is neither null nor empty."""
    return coalesce(array_size(vector) > 0, lit(False))


def is_nonzero_vector(vector: Column | str) -> Column:
    """Check whether the vector has at least one non-zero element."""
    return coalesce((array_max(vector) != 0) | (array_min(vector) != 0), lit(False))


def vector_to_text(vector: Column | str) -> Column:
    """Serialize a vector as a JSON array with enough precision for a lossless round trip."""
    return to_json(vector)


def vector_from_text(text: Column, width: int | None = None) -> Column:
    """Parse a JSON array of finite numbers; null if malformed or its size is neither 0 nor `width` (when given)."""
    is_numeric_array = text.rlike(r"\A\[(?: *+[-0-9][-+0-9.eE, ]*+)?\]\z")

    def is_valid_vector(vector: Column) -> Column:
        is_finite = (array_max(vector) < float("inf")) & (
            array_min(vector) > float("-inf")
        )
        has_expected_width = lit(True) if width is None else size(vector) == width
        return (size(vector) == 0) | (has_expected_width & is_finite)

    return when(
        is_numeric_array,
        get(F.filter(array(from_json(text, VECTOR)), is_valid_vector), 0),
    )


def vector_status(text: Column, vector: Column) -> Column:
    """Return the status of parsing `text` into `vector`: 'missing', 'malformed', 'empty' or 'ok'."""
    return (
        when(~is_non_empty(text), "missing")
        .when(vector.isNull(), "malformed")
        .when(size(vector) == 0, "empty")
        .otherwise("ok")
    )
