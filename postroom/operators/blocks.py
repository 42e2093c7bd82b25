"""Blockwise vector similarity scoring.

A join would copy both vectors into every pair. Instead, Spark shuffles each vector once to its group's partition,
where the task uses matrix multiplication and returns only the top-k candidate pairs.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, struct
from pyspark.sql.types import DoubleType, StructField, StructType

from postroom.functions.matrices import rowwise_dot, to_matrix, vector_widths
from postroom.operators.skew import KeySplit

# Added to the product of the norms so that cosine similarity with a zero vector is 0.
COSINE_EPSILON = 1e-10

_SCORES_PER_BLOCK = 1 << 20
_PAIRS_PER_BATCH = 4096
_SHORTLIST_TOLERANCE = 1e-9
_FEW_ROWS = 16

Rows = slice | np.ndarray


class GroupedBatch(NamedTuple):
    """A batch of streamed rows and their groups' buffered (`held`) rows; `spans` has each group's slice of both."""

    held: pa.RecordBatch
    streamed: pa.RecordBatch
    spans: list[tuple[slice, slice]]


def _iter_grouped_batches(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[GroupedBatch]:
    carryover = []
    for input_batch in batches:
        batch = pa.concat_batches([*carryover, input_batch])
        is_group_start = np.zeros(batch.num_rows, bool)
        for key in keys:
            is_group_start[1:] |= np.asarray(
                pc.not_equal(batch[key][1:], batch[key][:-1])
            )
        group_ids = is_group_start.cumsum()
        is_buffered = np.asarray(batch["held"].is_valid())
        buffered_bounds, streamed_bounds = (
            np.searchsorted(group_ids[mask], np.arange(group_ids[-1] + 2))
            for mask in (is_buffered, ~is_buffered)
        )
        matched_groups = np.flatnonzero(
            (np.diff(buffered_bounds) > 0) & (np.diff(streamed_bounds) > 0)
        )
        if len(matched_groups):
            yield GroupedBatch(
                pa.RecordBatch.from_struct_array(batch["held"].filter(is_buffered)),
                pa.RecordBatch.from_struct_array(
                    batch["streamed"].filter(~is_buffered)
                ),
                [
                    (
                        slice(*buffered_bounds[i : i + 2]),
                        slice(*streamed_bounds[i : i + 2]),
                    )
                    for i in matched_groups
                ],
            )
        carryover = [batch.filter(is_buffered & (group_ids == group_ids[-1]))]


def map_groups(
    buffered: DataFrame,
    streamed: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[GroupedBatch], Iterable[pa.RecordBatch]],
    schema: StructType,
) -> DataFrame:
    """Cogroup two DataFrames by key and apply `kernel`, buffering only one side of each group in memory.

    The kernel receives each streamed row once, along with all buffered rows in its group. Null keys never match.
    """
    sides = [
        df.dropna(subset=keys).select(*keys, struct("*").alias(side))
        for side, df in (("held", buffered), ("streamed", streamed))
    ]
    combined = sides[0].unionByName(sides[1], allowMissingColumns=True)
    ordered = combined.repartition(*keys).sortWithinPartitions(*keys, isnull("held"))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for groups in _iter_grouped_batches(batches, keys):
            yield from kernel(groups)

    return ordered.mapInArrow(process_partition, schema)


class Vectors:
    """A matrix of vectors with their L2 norms (`lengths`), computed once rather than per pair."""

    def __init__(self, values: np.ndarray, lengths: np.ndarray | None = None):
        self.values = values
        self.lengths = (
            np.sqrt(rowwise_dot(values, values)) if lengths is None else lengths
        )

    def __getitem__(self, rows: Rows) -> "Vectors":
        return Vectors(self.values[rows], self.lengths[rows])


class Cosine:
    """Cosine similarity."""

    @staticmethod
    def of_block(probes: Vectors, members: Vectors) -> np.ndarray:
        return (
            probes.values
            @ members.values.T
            / (np.outer(probes.lengths, members.lengths) + COSINE_EPSILON)
        )

    @staticmethod
    def of_pairs(probes: Vectors, members: Vectors) -> np.ndarray:
        return rowwise_dot(probes.values, members.values) / (
            probes.lengths * members.lengths + COSINE_EPSILON
        )


class NegativeSquaredDistance:
    """The squared Euclidean distance, negated so that a higher score is better."""

    @staticmethod
    def of_block(probes: Vectors, members: Vectors) -> np.ndarray:
        return 2 * probes.values @ members.values.T - np.add.outer(
            probes.lengths**2, members.lengths**2
        )

    @staticmethod
    def of_pairs(probes: Vectors, members: Vectors) -> np.ndarray:
        diffs = probes.values - members.values
        return -rowwise_dot(diffs, diffs)


Metric = type[Cosine] | type[NegativeSquaredDistance]


def _require_equal_dimensions(probe_dims: np.ndarray, member_dims: np.ndarray) -> None:
    probe_dims = probe_dims[probe_dims > 0]
    member_dims = member_dims[member_dims > 0]
    dims = np.union1d(probe_dims, member_dims)
    if len(probe_dims) and len(member_dims) and len(dims) > 1:
        raise ValueError(f"cannot compare vectors of unequal length: {dims.tolist()}")


def _rebatch(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        count += len(chunk)
        if count >= _PAIRS_PER_BATCH:
            yield from np.array_split(np.concatenate(buffer), count // _PAIRS_PER_BATCH)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)


class PairFilter:
    """Selects the pairs to score in a batch and breaks ties. The default allows all pairs and breaks ties by ID."""

    def __init__(self, groups: GroupedBatch):
        self.by_id = np.asarray(pc.rank(groups.streamed["email_id"]))
        self.is_narrowed = np.zeros(groups.held.num_rows, bool)

    def admitted(self, probe: int, members: slice) -> np.ndarray:
        """Return a mask of the eligible members for a probe flagged in `is_narrowed`."""
        return np.ones(members.stop - members.start, bool)

    def precedence(self, probe_rows: np.ndarray, member_rows: np.ndarray) -> np.ndarray:
        """Return the tie-breaker for a probe's equally scored pairs. Lower values rank first."""
        return self.by_id[member_rows]


class _BatchScorer:
    """Scores one batch of buffered probes and streamed members.

    Matrix multiplication selects a shortlist. It may round identical vectors differently, so the shortlist is then
    rescored pairwise.
    """

    def __init__(
        self,
        groups: GroupedBatch,
        metric: Metric,
        weights: Mapping[str, float],
        k: int,
        pair_filter: PairFilter,
    ):
        self.groups = groups
        self.metric = metric
        self.weights = weights
        self.k = k
        self.sieve = pair_filter
        probe_dims = vector_widths(groups.held["vector"])
        member_dims = np.stack(
            [vector_widths(groups.streamed[name]) for name in weights], axis=1
        )
        dims = np.union1d(probe_dims, member_dims)
        if np.count_nonzero(dims) > 1:
            for probe_span, member_span in groups.spans:
                _require_equal_dimensions(
                    probe_dims[probe_span], member_dims[member_span]
                )
        self.probes = Vectors(to_matrix(groups.held["vector"], dims[-1]))
        self.members = {
            name: Vectors(to_matrix(groups.streamed[name], dims[-1]))
            for name in weights
        }
        self.floors = np.asarray(groups.held["floor"])

    def _weighted(
        self, score_fn: Callable, probe_rows: Rows, member_rows: Rows
    ) -> np.ndarray:
        probes = self.probes[probe_rows]
        return sum(
            weight * score_fn(probes, self.members[name][member_rows])
            for name, weight in self.weights.items()
        )

    def _surplus_copies(self, member_span: slice) -> np.ndarray:
        """Flag members that cannot reach the top `k` because `k` others have identical vectors and lower IDs."""
        vectors = np.hstack(
            [members.values[member_span] for members in self.members.values()]
        )
        vector_counts = Counter()
        is_redundant = np.zeros(len(vectors), bool)
        for row in np.asarray(
            pc.sort_indices(self.groups.streamed["email_id"][member_span])
        ):
            vector = vectors[row].tobytes()
            vector_counts[vector] += 1
            is_redundant[row] = vector_counts[vector] > self.k
        return is_redundant

    def _shortlist(self, probe_span: slice, member_span: slice) -> Iterator[np.ndarray]:
        member_count = member_span.stop - member_span.start
        probes_per_block = max(_SCORES_PER_BLOCK // member_count, 1)
        prune_duplicates = (
            min(probe_span.stop - probe_span.start, member_count) > _FEW_ROWS
        )
        is_candidate = (
            ~self._surplus_copies(member_span)
            if prune_duplicates
            else np.ones(member_count, bool)
        )
        for start in range(probe_span.start, probe_span.stop, probes_per_block):
            rows = slice(start, min(start + probes_per_block, probe_span.stop))
            eligible = np.tile(is_candidate, (rows.stop - start, 1))
            for row in np.flatnonzero(self.sieve.is_narrowed[rows]):
                eligible[row] = self.sieve.admitted(start + row, member_span)
            candidates = np.flatnonzero(eligible.any(axis=0))
            if len(candidates):
                eligible = eligible[:, candidates]
                kth = max(len(candidates) - self.k, 0)
                scores = np.where(
                    eligible,
                    self._weighted(
                        self.metric.of_block, rows, member_span.start + candidates
                    ),
                    -np.inf,
                )
                thresholds = np.fmax(
                    np.partition(scores, kth)[:, kth], self.floors[rows]
                )
                thresholds -= _SHORTLIST_TOLERANCE * (
                    1 + np.abs(thresholds) + self.probes.lengths[rows] ** 2
                )
                probes, members = np.nonzero(eligible & (scores >= thresholds[:, None]))
                yield np.column_stack(
                    [start + probes, member_span.start + candidates[members]]
                )

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield bounded batches of (probe rows, member rows, scores), each with at most `k` pairs per probe."""
        shortlists = (
            pairs for span in self.groups.spans for pairs in self._shortlist(*span)
        )
        for pairs in _rebatch(shortlists):
            scores = self._weighted(self.metric.of_pairs, *pairs.T)
            order = np.lexsort((self.sieve.precedence(*pairs.T), -scores, pairs[:, 0]))
            probes = pairs[order, 0]
            top_indices = order[
                np.arange(len(order)) - np.searchsorted(probes, probes) < self.k
            ]
            yield *pairs[top_indices].T, scores[top_indices]


def top_k_candidate_pairs(
    probes: DataFrame,
    members: DataFrame,
    keys: Sequence[str],
    metric: Metric,
    weights: Mapping[str, float],
    k: int,
    pair_filter_cls: type[PairFilter] = PairFilter,
) -> DataFrame:
    """Score each probe against the members with matching keys, and return a small superset of its top `k` pairs.

    Probes have a `vector` and a nullable minimum score, `floor`. Members have an `email_id` and the vector columns
    named in `weights`; `score` is the weighted sum of the metric over those columns. Other columns from both sides
    are passed through. Only pairs allowed by `pair_filter_cls` are scored, and applying `top_k` by score and then by
    the filter's precedence gives exact results. Keys that are skewed on either side are salted into a grid of blocks.
    """
    probe_cols = [
        name for name in probes.columns if name not in (*keys, "vector", "floor")
    ]
    member_cols = [name for name in members.columns if name not in (*keys, *weights)]
    fields = [
        *probes.select(probe_cols).schema,
        *members.select(member_cols).schema,
        StructField("score", DoubleType()),
    ]
    names = [field.name for field in fields]

    def score_batch(groups: GroupedBatch) -> Iterator[pa.RecordBatch]:
        buffered = groups.held.select(probe_cols)
        streamed = groups.streamed.select(member_cols)
        for probe_rows, member_rows, scores in _BatchScorer(
            groups, metric, weights, k, pair_filter_cls(groups)
        ).pairs():
            yield pa.record_batch(
                [
                    *buffered.take(probe_rows).columns,
                    *streamed.take(member_rows).columns,
                    scores,
                ],
                names,
            )

    probe_split = KeySplit(probes, keys, "_down")
    member_split = KeySplit(members, keys, "_across")
    return map_groups(
        member_split.replicate(probe_split.scatter(probes, struct(*probe_cols))),
        probe_split.replicate(member_split.scatter(members, "email_id")),
        [*keys, probe_split.piece, member_split.piece],
        score_batch,
        StructType(fields),
    )
