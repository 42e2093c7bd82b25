"""Cluster all indexed emails into topics using k-means on the body embeddings.

Centres are initialized on a small sample and then refined on the full table. Iterations do not shuffle emails: each
task emits one partial sum per topic.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, col, posexplode

from postroom.functions import kmeans
from postroom.functions.matrices import from_matrix, to_matrix
from postroom.functions.vectors import is_nonzero_vector
from postroom.operators.ranking import hash_fraction
from postroom.schemas import to_ddl
from postroom.sources.folders import create_empty_df

NUM_TOPICS = 16
INIT_SAMPLE_SIZE = 1_024
INIT_TRIALS = 8
MAX_ITERATIONS = 100

# Clustering has converged once at most this fraction of emails is closer to another topic's centre than to their own.
REASSIGNMENT_TOLERANCE = 0.015

_RESULT_TYPES = {
    "email_id": "string",
    "topic": "int",
    "distance": "double",
    "topic_size": "bigint",
}


def _sample_vectors(emails: DataFrame) -> np.ndarray:
    """Sample about `INIT_SAMPLE_SIZE` distinct vectors, selected and ordered by hash to be independent of partitioning."""
    hashed_df = emails.select(hash_fraction("vector").alias("draw"), "vector")
    distinct_count = hashed_df.agg(approx_count_distinct("draw")).first()[0]
    sample_df = (
        hashed_df.filter(col("draw") * distinct_count < INIT_SAMPLE_SIZE)
        .distinct()
        .orderBy("draw")
        .limit(INIT_SAMPLE_SIZE)
    )
    return to_matrix(sample_df.toArrow()["vector"].combine_chunks())


def _run_kmeans_iteration(
    emails: DataFrame, centres: np.ndarray, previous_centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each cluster's size and vector sum, and the number of emails reassigned since `previous_centres`."""

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centres), centres.shape[1] + 2))
        for batch in batches:
            points = to_matrix(batch["vector"], centres.shape[1])
            topics = kmeans.nearest_centres(points, centres)
            reassigned_counts = np.bincount(
                topics,
                topics != kmeans.nearest_centres(points, previous_centres),
                len(centres),
            )
            totals += np.column_stack(
                [reassigned_counts, *kmeans.group_sums(points, topics, len(centres))]
            )
        yield pa.record_batch(
            [np.arange(len(centres)), from_matrix(totals)], ["topic", "totals"]
        )

    partials_df = emails.select("vector").mapInArrow(
        aggregate_partition, "topic bigint, totals array<double>"
    )
    aggregated = (
        partials_df.select("topic", posexplode("totals"))
        .groupBy("topic", "pos")
        .sum("col")
        .toArrow()
    )
    totals = np.zeros((len(centres), centres.shape[1] + 2))
    totals[np.asarray(aggregated[0]), np.asarray(aggregated[1])] = np.asarray(
        aggregated[2]
    )
    return totals[:, 1].astype(np.int64), totals[:, 2:], int(totals[:, 0].sum())


def _update_centres(
    sizes: np.ndarray, sums: np.ndarray, sample: np.ndarray
) -> np.ndarray:
    """Compute each cluster's mean. Reinitialize an empty cluster at the sampled vector farthest from its nearest centre."""
    means = sums / np.maximum(sizes, 1)[:, None]
    has_centre = sizes > 0
    for topic in np.flatnonzero(~has_centre):
        means[topic] = sample[
            kmeans.min_squared_distances(sample, means[has_centre]).argmax()
        ]
        has_centre[topic] = True
    # Round to single precision to mask floating-point differences from the order in which partial sums were added.
    return means.astype(np.float32).astype(float)


def _fit_kmeans(
    emails: DataFrame, sample: np.ndarray, num_topics: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run k-means to convergence. Return the centres used for assignment and the resulting cluster means and sizes."""
    trials = [
        kmeans.fit(sample, num_topics, MAX_ITERATIONS, seed)
        for seed in range(INIT_TRIALS)
    ]
    centres = min(
        trials, key=lambda trial: kmeans.min_squared_distances(sample, trial).sum()
    )
    sizes, sums, _ = _run_kmeans_iteration(emails, centres, centres)
    for _ in range(MAX_ITERATIONS):
        means = _update_centres(sizes, sums, sample)
        next_sizes, sums, num_reassigned = _run_kmeans_iteration(emails, means, centres)
        if sizes.all() and num_reassigned <= REASSIGNMENT_TOLERANCE * sizes.sum():
            return centres, means, sizes
        centres, sizes = means, next_sizes
    raise RuntimeError(f"the topics did not settle within {MAX_ITERATIONS} passes")


def cluster_topics(index: DataFrame, num_topics: int = NUM_TOPICS) -> DataFrame:
    """Return the topic, distance to the topic mean and topic size for each email with a nonzero body embedding."""
    emails = index.filter(is_nonzero_vector("body_embedding")).select(
        "email_id", col("body_embedding").alias("vector")
    )
    sample = _sample_vectors(emails)
    if not len(sample):
        return create_empty_df(index.sparkSession, _RESULT_TYPES)
    centres, means, sizes = _fit_kmeans(emails, sample, num_topics)

    def assign_topics(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = to_matrix(batch["vector"], centres.shape[1])
            topics = kmeans.nearest_centres(points, centres).astype(np.int32)
            distances = np.sqrt(kmeans.squared_distances(points, means[topics]))
            yield pa.record_batch(
                [batch["email_id"], topics, distances, sizes[topics]],
                list(_RESULT_TYPES),
            )

    return emails.mapInArrow(assign_topics, to_ddl(_RESULT_TYPES))
