"""Column expressions for arrays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    collect_list,
    explode_outer,
    lit,
    sort_array,
    struct,
)


def has_label(labels: Column | str, label: str) -> Column:
    """Check whether the array contains the exact label. Returns false rather than null for a null array."""
    return coalesce(array_contains(labels, label), lit(False))


def null_to_empty_array(array_col: Column | str) -> Column:
    """Replace null with an empty array."""
    return coalesce(array_col, array())


def non_null_array(*cols: Column) -> Column:
    """Build an array of the non-null values, preserving their order."""
    return array_compact(array(*cols))


def with_column_evaluated_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column whose expensive expression is evaluated only once per row.

    The optimizer inlines a regular column's expression into every downstream filter on it, but not a generator's.
    """
    return df.withColumn(col_name, explode_outer(array(expr)))


def collect_sorted(*fields: Column | str) -> Column:
    """Aggregate a group into an array of structs, ordered by the leading fields. The group must be small."""
    return sort_array(collect_list(struct(*fields)))
