"""Multinomial logistic regression with MLlib's objective and optimizer steps, but with gradients stored in tables.

MLlib sends a labels-by-buckets gradient to the driver on every iteration. Here the examples are sharded, the weights
are split into label blocks, and a shuffle cogroups them. The driver collects a few sums per iteration and the final weights.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    explode,
    lit,
    pmod,
    sequence,
    unwrap_udt,
)

from postroom.learning.descent import minimize
from postroom.sources.folders import materialize, temporary_tables

LABELS_PER_BLOCK = 16
EXAMPLES_PER_SHARD = 10_000

_BATCH_ROWS = 256
_VECTOR_SCHEMA = (
    "vector long, block long, weights binary, loss double, dots array<double>"
)


def _feature_indices(num_buckets: int) -> Column:
    """Return the active bucket indices of `features`, plus a constant index for the intercept."""
    return array_append(unwrap_udt("features")["indices"], num_buckets)


def _iter_log_probabilities(
    terms: pa.Array, weights: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each batch's row slice, active buckets, row-by-bucket indicator matrix and per-label log probabilities."""
    for start in range(0, len(terms), _BATCH_ROWS):
        batch = slice(start, start + _BATCH_ROWS)
        active_buckets, inverse_indices = np.unique(
            np.asarray(terms[batch].flatten()), return_inverse=True
        )
        indicators = np.zeros((len(terms[batch]), len(active_buckets)))
        indicators[
            np.repeat(np.arange(len(indicators)), terms[batch].value_lengths()),
            inverse_indices,
        ] = 1
        margins = indicators @ weights[active_buckets]
        margins -= margins.max(axis=1, keepdims=True)
        yield batch, active_buckets, indicators, margins - np.log(
            np.exp(margins).sum(axis=1, keepdims=True)
        )


def _decode_weights(blocks: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(block.as_buffer()) for block in blocks["weights"]]


def _blocks_to_matrix(blocks: pa.Table, num_buckets: int) -> np.ndarray:
    return np.hstack(
        [
            block.reshape(num_buckets + 1, -1)
            for block in _decode_weights(blocks.sort_by("block"))
        ]
    )


def _linear_combination(vectors_df: DataFrame, coefficients: np.ndarray) -> DataFrame:
    """Compute a weighted sum of the stored vectors, block by block."""

    def sum_blocks(blocks: pa.Table) -> pa.Table:
        total = sum(
            coefficients[vector_id] * values
            for vector_id, values in zip(
                blocks["vector"].to_pylist(), _decode_weights(blocks)
            )
        )
        return pa.table({"block": blocks["block"][:1], "weights": [total.tobytes()]})

    return vectors_df.groupBy("block").applyInArrow(
        sum_blocks, "block long, weights binary"
    )


def _matrix_to_blocks(
    vector_id: int, matrix: np.ndarray, loss: float = 0.0
) -> pa.Table:
    """Serialize a buckets-by-labels matrix as the block rows of vector `vector_id`. The first row stores the loss."""
    rows = [
        {
            "vector": vector_id,
            "block": block,
            "weights": matrix[:, start : start + LABELS_PER_BLOCK].tobytes(),
        }
        for block, start in enumerate(range(0, matrix.shape[1], LABELS_PER_BLOCK))
    ]
    return pa.Table.from_pylist(
        [row | {"loss": 0.0 if row["block"] else loss, "dots": [0.0]} for row in rows]
    )


def _aggregate_latest_block(blocks: pa.Table) -> pa.Table:
    """Sum the partials for one block of the latest vector and compute its dot product with that block of every vector."""
    blocks = blocks.sort_by("vector")
    latest_id = blocks["vector"][-1].as_py()
    values = _decode_weights(blocks)
    total = sum(values[latest_id:])
    loss = sum(blocks["loss"][latest_id:].to_pylist())
    dot_products = [total @ other for other in (*values[:latest_id], total)]
    aggregates = {"weights": [total.tobytes()], "loss": [loss], "dots": [dot_products]}
    return pa.table({"vector": [latest_id], "block": blocks["block"][:1]} | aggregates)


class _SoftmaxLoss:
    """Mean log loss with L2 regularization. Optimization uses standardized features for faster convergence."""

    def __init__(self, frequencies: np.ndarray, total: int, penalty: float):
        self.total = total
        self.penalty = penalty
        self.means = frequencies / total
        std_devs = np.sqrt(self.means * (1 - self.means) * total / (total - 1))
        self.scales = np.divide(
            1, std_devs, out=np.zeros_like(std_devs), where=std_devs > 0
        )[:, None]

    def plain_weights(self, blocks: pa.Table) -> np.ndarray:
        weights = _blocks_to_matrix(blocks, len(self.means))
        weights[:-1] *= self.scales
        weights[-1] -= self.means @ weights[:-1]
        return weights

    def of_shard(
        self, examples: pa.Table, blocks: pa.Table
    ) -> tuple[np.ndarray, float]:
        """Compute one shard's contribution to the gradient and the loss."""
        weights = self.plain_weights(blocks)
        labels = np.asarray(examples["label"])
        sample_weights = np.asarray(examples["count"]) / self.total
        gradient = self.penalty * sample_weights.sum() * weights
        gradient[-1] = 0
        loss = np.vdot(gradient, weights) / 2
        for batch, active_buckets, indicators, log_probs in _iter_log_probabilities(
            examples["terms"].combine_chunks(), weights
        ):
            target_indices = np.arange(len(log_probs)), labels[batch]
            loss -= sample_weights[batch] @ log_probs[target_indices]
            errors = np.exp(log_probs)
            errors[target_indices] -= 1
            gradient[active_buckets] += indicators.T @ (
                errors * sample_weights[batch, None]
            )
        gradient[:-1] -= np.outer(self.means, gradient[-1])
        gradient[:-1] *= self.scales
        return gradient, float(loss)


def _fit(
    examples: DataFrame,
    label_counts: Sequence[int],
    num_buckets: int,
    penalty: float,
    max_iterations: int,
) -> np.ndarray:
    spark = examples.sparkSession
    distinct_df = materialize(
        examples.groupBy(_feature_indices(num_buckets).alias("terms"), "label").count(),
        "examples",
    )
    term_counts = (
        distinct_df.select(explode("terms").alias("term"), "count")
        .groupBy("term")
        .sum("count")
        .toArrow()
    )
    loss = _SoftmaxLoss(
        np.bincount(*map(np.asarray, term_counts.columns))[:-1],
        sum(label_counts),
        penalty,
    )
    num_shards = min(
        math.ceil(distinct_df.count() / EXAMPLES_PER_SHARD),
        spark.sparkContext.defaultParallelism,
    )

    def group_by_shard(df: DataFrame, shard: Column):
        # Over-partition so that shards are unlikely to hash to the same task.
        return (
            df.withColumn("shard", shard)
            .repartition(4 * num_shards - 3, "shard")
            .groupBy("shard")
        )

    def init_from_priors(
        _batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        initial_weights = np.zeros((num_buckets + 1, len(label_counts)))
        initial_weights[-1] = np.log1p(label_counts) - np.log1p(label_counts).mean()
        yield from _matrix_to_blocks(0, initial_weights).to_batches()

    vector_files = materialize(
        spark.range(1, numPartitions=1).mapInArrow(init_from_priors, _VECTOR_SCHEMA),
        "priors",
    ).inputFiles()

    def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        def compute_shard_gradient(shard: pa.Table, blocks: pa.Table) -> pa.Table:
            return _matrix_to_blocks(len(coefficients), *loss.of_shard(shard, blocks))

        vectors_df = spark.read.schema(_VECTOR_SCHEMA).parquet(*vector_files)
        examples_by_shard = group_by_shard(
            distinct_df, pmod(F.hash("terms", "label"), lit(num_shards))
        )
        weights_by_shard = group_by_shard(
            _linear_combination(vectors_df, coefficients),
            explode(sequence(lit(0), lit(num_shards - 1))),
        )
        partials_df = examples_by_shard.cogroup(weights_by_shard).applyInArrow(
            compute_shard_gradient, _VECTOR_SCHEMA
        )
        gradient_df = materialize(
            vectors_df.union(partials_df)
            .groupBy("block")
            .applyInArrow(_aggregate_latest_block, _VECTOR_SCHEMA),
            "gradient",
        )
        vector_files.extend(gradient_df.inputFiles())
        losses, dot_products = zip(*gradient_df.select("loss", "dots").collect())
        return sum(losses), np.sum(dot_products, axis=0)

    best_coefficients = minimize(objective, max_iterations)
    return loss.plain_weights(
        _linear_combination(
            spark.read.schema(_VECTOR_SCHEMA).parquet(*vector_files), best_coefficients
        ).toArrow()
    )


class Softmax:
    """Softmax classifier trained on hashed binary `features`. Each example's `label` is an index into `label_counts`."""

    def __init__(
        self,
        examples: DataFrame,
        label_counts: Sequence[int],
        penalty: float,
        max_iterations: int,
    ):
        self.buckets = examples.first()["features"].size
        with temporary_tables():
            weights = _fit(
                examples, label_counts, self.buckets, penalty, max_iterations
            )
        self.weights = examples.sparkSession.sparkContext.broadcast(weights)

    def _read_off(
        self, output_fn: Callable[[np.ndarray], np.ndarray], return_type: str
    ) -> Column:
        weights = self.weights

        def score(terms: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [
                        output_fn(log_probs)
                        for *_, log_probs in _iter_log_probabilities(
                            terms, weights.value
                        )
                    ]
                )
            )

        return arrow_udf(score, return_type)(_feature_indices(self.buckets))

    def prediction(self) -> Column:
        """Return the most likely label given a row's `features`."""
        return self._read_off(lambda log_probs: log_probs.argmax(axis=1), "long")

    def probability(self, label: int) -> Column:
        """Return the probability of `label` given a row's `features`."""
        return self._read_off(lambda log_probs: np.exp(log_probs[:, label]), "double")
