"""Prefilter a large table by the join keys of a smaller one to reduce shuffle size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

MAX_LISTED_KEYS = 100

# Maximum number of (word index, bits) pairs to broadcast. The false positive rate is about 0.5% for
# four million keys and 20% for twenty million.
FILTER_WORDS = 1 << 20


class KeyBloomFilter:
    """Bloom filter over the keys in `keys_df`, stored as a table of 64-bit words with a bounded size for any input."""

    def __init__(self, keys_df: DataFrame, keys: Sequence[str]):
        key_hash = xxhash64(*keys)
        word_index = shiftrightunsigned(key_hash, 18) % FILTER_WORDS
        bit_positions = [
            shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (0, 6, 12)
        ]
        bit1, bit2, bit3 = [
            call_function("shiftleft", lit(1).cast("long"), pos)
            for pos in bit_positions
        ]
        mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
        self._words = broadcast(
            keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
        )
        self._passes = (word_index == col("_word")) & (
            mask.bitwiseAND(bitwise_not("_bits")) == 0
        )

    def maybe(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, plus any false positives."""
        return df.join(self._words, self._passes, "left_semi")

    def surely_not(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter (the complement of `maybe`)."""
        return df.join(self._words, self._passes, "left_anti")


def prefilter(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop most rows whose keys are not in `keys_df`. False positives can remain, so an exact join must follow.

    If the first key has low cardinality, its values are pushed down as a filter so the scan can skip row groups.
    This check evaluates `keys_df` eagerly, so it should be materialized or cheap to compute.
    """
    key_values = keys_df.select(keys[0]).distinct().limit(MAX_LISTED_KEYS + 1).collect()
    if len(key_values) > MAX_LISTED_KEYS:
        return KeyBloomFilter(keys_df, keys).maybe(df)
    filtered_df = df.filter(col(keys[0]).isin([key for (key,) in key_values]))
    return (
        filtered_df
        if len(keys) == 1
        else KeyBloomFilter(keys_df, keys).maybe(filtered_df)
    )
