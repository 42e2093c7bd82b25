"""Weighted mixing of data sources with exact word budgets.

Each source's documents are ordered by hash. The source is repeated for as many full epochs as its target allows, and
the exact number of remaining words is taken from the start of that order. Only ids and sizes are sorted.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from postroom.llm.documents import doc_key, nest_row
from postroom.llm.words import WordSequence, word_count
from postroom.operators.skew import KeySplit
from postroom.sources.folders import materialize


def _source_key() -> Column:
    """Wrap `source` in a struct to get a null-safe join key that sorts nulls last."""
    return struct(col("source").isNull().alias("unnamed"), col("source").alias("name"))


def with_prefix_sum(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], value: Column
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `value` within each group, without sending a whole group to one task.

    Rows are range-partitioned and materialized to keep the partition boundaries stable. Each partition computes a
    local prefix sum, offset by the totals of the preceding partitions.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        "range", spark_partition_id()
    )
    partitioned = materialize(
        partitioned.withColumn("amount", value.cast("long")), "ranges"
    )

    def sum_preceding(partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum("amount").over(window), lit(0))

    totals = partitioned.groupBy(*group_cols, "range").agg(
        F.sum("amount").alias("amount")
    )
    offsets = totals.select(
        *group_cols, "range", sum_preceding(group_cols, ["range"]).alias("before")
    )
    joined = partitioned.join(offsets, [*group_cols, "range"])
    return joined.withColumn(
        "before", col("before") + sum_preceding([*group_cols, "range"], order_cols)
    ).drop("range", "amount")


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select(lit(0).alias("all"), _source_key().alias("source")).distinct()
    ranked = with_prefix_sum(sources, ["all"], ["source"], lit(1))
    weight = get(
        lit([float(weight) for weight in weights]),
        (col("before") % len(weights)).cast("int"),
    )
    return ranked.select(col("source.name").alias("source"), weight.alias("weight"))


def _with_targets(sources: DataFrame, volume: float, max_epochs: float) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit weight until the capped sources meet the budget."""
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    rate = 0.0
    while True:
        is_capped = cap <= weight * rate
        aggs = [
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ]
        total_words, capped_words, uncapped_weight = sources.agg(*aggs).first()
        if (
            not uncapped_weight
            or (next_rate := (volume * total_words - capped_words) / uncapped_weight)
            <= rate
        ):
            return sources.select(
                "source", "source_size", least(cap, weight * rate).alias("target")
            )
        rate = next_rate


def _truncate_to_words(texts: pa.Array, counts: pa.Array) -> pa.Array:
    """Truncate each text to its word count in `counts`. Return null where the count is null or 0."""
    truncated = [None] * len(texts)
    for i, count in enumerate(counts.to_pylist()):
        if count:
            words = WordSequence(texts[i : i + 1])
            truncated[i] = words.data[: words.ends[count - 1]].tobytes()
    return pa.array(truncated, pa.string())


class DataMixture:
    """A weighted mixture of `docs` by their `source` column, configured by a table of `source` and `weight`.

    A document's size is its word count, split on ASCII whitespace. The total budget is `volume` times the corpus size
    and is allocated to sources by weight. Each target is capped at `max_epochs` times the source's size. The excess is
    redistributed to the other sources, or left unused if all are capped. Each source contributes exactly its target,
    rounded to a whole word.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and multiple weights for
    one source are summed. Null and empty texts have size 0 and are never selected. Duplicate rows count as separate
    documents, and hash ties resolve to the smaller id. The result is deterministic for the same rows and `seed`,
    regardless of partitioning.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        volume: float = 1.0,
        max_epochs: float = 4.0,
        seed: int = 0,
    ):
        if volume < 0 or max_epochs < 0:
            raise ValueError("the volume and the number of epochs cannot be negative")
        self.docs = docs
        sizes = docs.select(
            _source_key().alias("source"),
            doc_key().alias("doc"),
            word_count("text").alias("size"),
        )
        sizes = materialize(
            sizes.groupBy("source", "doc", "size").agg(F.count("*").alias("copies")),
            "sizes",
        )
        total_words = col("size") * col("copies")
        weights = weights.groupBy(_source_key().alias("source")).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        sources = (
            sizes.groupBy("source")
            .agg(F.sum(total_words).alias("source_size"))
            .join(weights, "source", "left")
        )
        sources = materialize(
            sources.withColumn("weight", greatest("weight", lit(0.0))), "sources"
        )
        hashed = sizes.withColumn("lot", xxhash64(lit(seed), "doc"))
        offsets = with_prefix_sum(hashed, ["source"], ["lot", "doc"], total_words)
        self._placed = KeySplit(sizes, ["source"]).join(
            offsets, _with_targets(sources, volume, max_epochs), salt="lot"
        )

    @staticmethod
    def _taken(copy_index: Column) -> Column:
        budget = F.round("target").cast("long")
        size = col("size")
        epoch_size = greatest("source_size", lit(1))
        remaining = budget % epoch_size - col("before") - copy_index * size
        return call_function("div", budget, epoch_size) * size + least(
            greatest(remaining, lit(0)), size
        )

    def shares(self) -> DataFrame:
        """Return the word allocation for each input row.

        The columns are `doc_id`, `size`, `source_size`, the source's `target`, `taken` (words selected) and `source`.
        """
        df = self._placed.withColumn(
            "copy", explode(sequence(lit(0), col("copies") - 1))
        )
        taken = self._taken(col("copy")).alias("taken")
        return df.select(
            "doc.doc_id",
            "size",
            "source_size",
            "target",
            taken,
            col("source.name").alias("source"),
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus with the columns of `docs`. Each row appears once per epoch that selects it.

        At most one row per source has its `text` truncated to fit the budget.
        """
        keyed = nest_row(self.docs, source=_source_key(), doc=doc_key())
        copy_index = (
            row_number().over(Window.partitionBy("source", "doc").orderBy("size")) - 1
        )
        df = (
            keyed.join(self._placed, ["source", "doc"])
            .withColumn("taken", self._taken(copy_index))
            .filter("taken > 0")
        )
        df = df.withColumn(
            "epoch", explode(sequence(lit(0), expr("(taken - 1) div size")))
        )
        df = df.withColumn(
            "n_words", least("size", col("taken") - col("epoch") * col("size"))
        )
        is_partial = col("n_words") < col("size")
        truncated = arrow_udf(_truncate_to_words, "string")(
            when(is_partial, col("row.text")), when(is_partial, col("n_words"))
        )
        df = df.withColumn(
            "row", col("row").withField("text", coalesce(truncated, "row.text"))
        )
        return df.select("row.*")
