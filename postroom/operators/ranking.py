"""Top-k ranking per group. For unbounded rankings, see `skew.RangeSplit`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc_nulls_last,
    greatest,
    lit,
    shiftrightunsigned,
    struct,
    unix_micros,
    xxhash64,
)

_NULLS_LAST_SENTINEL = 2**63 - 1


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top `k` rows of each group, ranked from 1.

    Spark applies the limit in every input partition before the shuffle (for k up to 1,000 by default), so even a
    heavily skewed group sends only `k` rows per partition to the task that ranks it.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, with all its columns."""
    return top_k(df, group_cols, order_by, 1, "_position").drop("_position")


def newest_first() -> list[Column]:
    """Return the sort order for indexed emails: newest first, nulls last, ties broken by ascending id."""
    return [desc_nulls_last("sent_at"), asc("email_id")]


def recency_sort_key() -> Column:
    """Return a single ascending sort key equivalent to `newest_first`."""
    return struct(
        coalesce(-unix_micros("sent_at"), lit(_NULLS_LAST_SENTINEL)).alias("age"),
        "email_id",
    )


def share_of_max(
    counts_df: DataFrame, group_cols: Sequence[str], count_col: str = "email_count"
) -> DataFrame:
    """Add `percent_of_max`: each count as a percentage of its group's maximum (at least 1). Meant for small groups."""
    max_count = greatest(F.max(count_col).over(Window.partitionBy(*group_cols)), lit(1))
    return counts_df.withColumn("percent_of_max", col(count_col) * 100 / max_count)


def hash_fraction(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1), for sampling that is deterministic across retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)
