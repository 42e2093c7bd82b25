"""Mitigate data skew by splitting heavy keys, such as a shared mailbox with a third of all emails, across tasks.

Heavy keys are detected with one aggregation over the key columns. Only the heaviest are split; all other keys stay
in split 0, so without skew the plan is a plain join or window. Splitting never affects the results.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    from_json,
    get,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from postroom.sources.folders import materialize

HEAVY_ROWS_SETTING = "spark.postroom.heavyKeyRows"
DEFAULT_HEAVY_ROWS = 20_000

# Any key outside the 512 heaviest holds less than 1/512 of the rows.
MAX_HEAVY_KEYS = 512

# Splits are hash-partitioned, so balancing the load takes several per task and several per heavy key.
SPLITS_PER_TASK = 8
MIN_SPLITS_PER_KEY = 4

# These cap the number of range boundaries and the sample they are drawn from, regardless of table size.
MAX_SPLITS = 16_384
SAMPLE_ROWS_PER_SPLIT = 16

_TYPICAL_KEY_BYTES = 50


def _estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


class KeySplit:
    """Distributes each heavy key of `df` across multiple splits by salting."""

    def __init__(self, df: DataFrame, keys: Sequence[str], split_col: str = "_piece"):
        self.keys = list(keys)
        self.piece = split_col
        conf = df.sparkSession.conf
        skew_threshold = int(conf.get(HEAVY_ROWS_SETTING, str(DEFAULT_HEAVY_ROWS)))
        max_splits = min(
            SPLITS_PER_TASK * int(conf.get("spark.sql.shuffle.partitions")), MAX_SPLITS
        )
        key_counts = self._count_heaviest(df, skew_threshold)
        self.piece_rows = max(
            math.ceil(skew_threshold / MIN_SPLITS_PER_KEY),
            sum(key_counts.values()) // max_splits,
        )
        self.pieces = {
            key: math.ceil(n / self.piece_rows)
            for key, n in key_counts.items()
            if n > self.piece_rows
        }

    def _fingerprint(self) -> Column:
        return xxhash64(*self.keys)

    def _count_heaviest(self, df: DataFrame, skew_threshold: int) -> dict[int, int]:
        # Skip the counting job if the table is too small to contain a heavy key, such as a small micro-batch.
        if _estimated_bytes(df.select(self.keys)) < skew_threshold * _TYPICAL_KEY_BYTES:
            return {}
        counts_df = (
            df.groupBy(self._fingerprint())
            .count()
            .filter(col("count") > skew_threshold)
        )
        return dict(counts_df.orderBy(desc("count")).limit(MAX_HEAVY_KEYS).collect())

    def _entry(self, values: Column) -> Column:
        """Look up the row's key in an array with one element per heavy key. Return null for all other keys."""
        key_hashes = lit(list(self.pieces)).cast("array<bigint>")
        return get(
            values, (array_position(key_hashes, self._fingerprint()) - 1).cast("int")
        )

    def _piece_count(self) -> Column:
        return coalesce(self._entry(lit(list(self.pieces.values()))), lit(1))

    def scatter(self, df: DataFrame, salt: Column | str) -> DataFrame:
        """Assign each row to a split of its key. `salt` must vary within a key; hashing keeps retries deterministic."""
        split_id = (
            pmod(xxhash64(salt), self._piece_count()).cast("int")
            if self.pieces
            else lit(0)
        )
        return df.withColumn(self.piece, split_id)

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every split of its key."""
        split_id = (
            explode(sequence(lit(0), self._piece_count() - 1))
            if self.pieces
            else lit(0)
        )
        return df.withColumn(self.piece, split_id)

    def shuffle(self, df: DataFrame) -> DataFrame:
        """Repartition by key and split, so downstream joins and windows on those columns can reuse the partitioning."""
        return (
            df.repartition(*self.keys, self.piece)
            if self.pieces
            else df.repartition(*self.keys)
        )

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        salt: Column | str,
        how: str = "inner",
    ) -> DataFrame:
        """Perform a salted inner, left, semi or anti join on the keys. `lookup_df` should have few rows per key."""
        return (
            self.scatter(df, salt)
            .join(self.replicate(lookup_df), [*self.keys, self.piece], how)
            .drop(self.piece)
        )


class RangeSplit(KeySplit):
    """Range-partitions each heavy key by `order`, for window functions that span an entire key.

    The window is computed per split, then combined with an aggregate of the preceding splits from a table with one row
    per split. `order` is a single ascending sort key, usually a struct, that is unique within each key.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Column):
        super().__init__(df, keys)
        self.order = order
        if self.pieces:
            self._choose_cuts(df)

    def _heavy(self, df: DataFrame) -> DataFrame:
        return df.filter(self._fingerprint().isin(list(self.pieces)))

    def _choose_cuts(self, df: DataFrame) -> None:
        """Store every nth sampled value as a literal range boundary. The sample size scales with the split count."""
        step = min(SAMPLE_ROWS_PER_SPLIT, self.piece_rows)
        values_df = self._heavy(df).select(
            self._fingerprint().alias("key"), self.order.alias("value")
        )
        sample_df = values_df.sample(step / self.piece_rows, seed=0)
        every_nth = F.filter(
            sort_array(collect_list("value")), lambda _, i: (i + 1) % step == 0
        )
        bounds_df = sample_df.groupBy("key").agg(every_nth.alias("cuts"))
        bounds_rows = bounds_df.select("key", size("cuts"), to_json("cuts")).collect()
        self.pieces = {key: count + 1 for key, count, _ in bounds_rows}
        bounds_json = ",".join(text for _, _, text in bounds_rows)
        self._cuts = from_json(
            lit(f"[{bounds_json}]"), ArrayType(bounds_df.schema["cuts"].dataType)
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Assign each row to the range containing its sort key, by binary search over its key's boundaries."""
        if not self.pieces:
            return df.withColumn(self.piece, lit(0))
        steps = [
            2**power
            for power in reversed(range(max(self.pieces.values()).bit_length()))
        ]

        def find_range_index(bounds: Column) -> Column:
            def advance(pos: Column, step: Column) -> Column:
                return when(
                    try_element_at(bounds, pos + step) <= self.order, pos + step
                ).otherwise(pos)

            return when(bounds.isNull(), 0).otherwise(
                aggregate(lit(steps), lit(0), advance)
            )

        # A nullable join key would be evaluated twice, because Spark infers an IsNotNull filter for it.
        split_id = coalesce(
            transform(array(self._entry(self._cuts)), find_range_index)[0], lit(0)
        )
        return df.withColumn(self.piece, split_id)

    def window(self, partition_cols: Sequence[str] = ()) -> WindowSpec:
        """Return a window from the start of the split to the current row. `partition_cols` subdivides the keys."""
        window_spec = Window.partitionBy(
            *partition_cols, *self.keys, self.piece
        ).orderBy(self.order)
        return window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def with_carry(
        self,
        df: DataFrame,
        agg_func: Callable[[Column], Column],
        value: Column,
        partition_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Add `_carry`: the sum, min or max (`agg_func`) of `value` over all preceding splits, or null if none exist."""
        if not self.pieces:
            return df.withColumn("_carry", lit(None))
        group_cols = [*self.keys, *partition_cols]
        totals_df = (
            self._heavy(df)
            .groupBy(*group_cols, self.piece)
            .agg(agg_func(value).alias("_carry"))
        )
        preceding = (
            Window.partitionBy(*group_cols)
            .orderBy(self.piece)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        # Materialize so that Spark knows the table's actual size and broadcasts it if it is small.
        carry_df = materialize(
            totals_df.withColumn("_carry", agg_func(col("_carry")).over(preceding)),
            "carries",
        )
        return df.join(carry_df, [*group_cols, self.piece], "left")

    def row_number(
        self, df: DataFrame, output_col: str, partition_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Number the rows returned by `assign` from 1 across all splits of their key. The keys must not be null."""
        position = coalesce("_carry", lit(0)).cast("bigint") + F.row_number().over(
            self.window(partition_cols)
        )
        return (
            self.with_carry(df, F.sum, lit(1), partition_cols)
            .withColumn(output_col, position)
            .drop("_carry", self.piece)
        )


def deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run `dropDuplicates` without skew from heavily duplicated rows. Streaming inputs must not have nested columns.

    For batch inputs Spark already deduplicates before the shuffle. For streams it does not, so each task first
    deduplicates within each Arrow batch of a few thousand rows.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return (
        df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    ).dropDuplicates(list(keys))
