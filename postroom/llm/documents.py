"""Helpers for keying and filtering documents, and for passing their other columns through an operator."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64
from pyspark.sql.types import StructType

from postroom.operators.prefilter import KeyBloomFilter


def doc_key() -> Column:
    """Return a non-null composite key of `doc_id` and a hash of `text`. Keys are equal only when both match."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def nest_row(df: DataFrame, *drop_cols: str, **columns: Column) -> DataFrame:
    """Nest all input columns except `drop_cols` in a `row` struct to avoid name collisions, and add `columns`."""
    df = df.select(
        struct("*").alias("row"),
        *[value.alias(name) for name, value in columns.items()]
    )
    return df.withColumn("row", col("row").dropFields(*drop_cols)) if drop_cols else df


def build_schema(df: DataFrame, passthrough_col: str, extra_ddl: str) -> StructType:
    """Build a schema from one column of `df`, followed by the columns defined in `extra_ddl`."""
    return StructType([df.schema[passthrough_col], *StructType.fromDDL(extra_ddl)])


def filter_by_keep_flags(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter documents using a materialized table of distinct `doc` keys and `keep` flags.

    Documents without a flag pass through, including duplicates; those flagged to keep are deduplicated. A Bloom filter
    limits the shuffle to documents that may have a flag.
    """
    keyed = nest_row(docs, doc=doc_key())
    bloom_filter = KeyBloomFilter(keep_flags, ["doc"])
    joined = bloom_filter.maybe(keyed).join(
        keep_flags.select("doc", "keep"), "doc", "left"
    )
    deduplicated = joined.filter("keep").dropDuplicates(["doc"])
    parts = [
        bloom_filter.surely_not(keyed),
        joined.filter(col("keep").isNull()),
        deduplicated,
    ]
    return reduce(DataFrame.union, [part.select("row.*") for part in parts])
