"""Exact top-k search by inner product with MaxScore (Turtle and Flood, 1995).

Rows and queries map terms, such as the words of a text or the dimensions of a quantized vector, to integer weights.
Each term has an upper bound on its score contribution. Terms whose combined bounds cannot exceed the current k-th best
score are non-essential. Only the posting lists of essential terms are traversed; non-essential lists are probed for
a row only while it can still enter the top k. Weights may be negative.

Each shard of rows is searched with each block of queries, and the per-shard results are merged.
"""

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from postroom.functions.arrays import with_column_evaluated_once
from postroom.llm.words import run_starts

SHARD_POSTINGS = 1 << 20
BLOCK_QUERIES = 1 << 12

# Shards are searched in growing segments, starting at this size, to establish a pruning threshold early.
FIRST_SEGMENT_ROWS = 1 << 10

MAX_SCORE = 2**63 - 1


class _PostingList:
    """A term's postings within a segment. Uses a dense, zero-filled weight array if most rows contain the term."""

    def __init__(self, rows: np.ndarray, weights: np.ndarray, size: int):
        self.least = min(0, int(weights.min()))
        self.most = max(0, int(weights.max()))
        self.rows, self.weights = rows, weights
        if 2 * len(rows) > size:
            self.rows = None
            self.weights = np.zeros(size, np.int64)
            self.weights[rows] = weights

    def bound(self, query_weight: int) -> int:
        return query_weight * (self.most if query_weight > 0 else self.least)

    def traverse(self, scores: np.ndarray, query_weight: int) -> None:
        contributions = query_weight * self.weights.astype(scores.dtype, copy=False)
        if self.rows is None:
            scores += contributions
        else:
            scores[self.rows] += contributions

    def probe(self, rows: np.ndarray) -> np.ndarray:
        if self.rows is None:
            return self.weights.take(rows)
        positions = np.searchsorted(self.rows, rows)
        return self.weights.take(positions, mode="clip") * (
            self.rows.take(positions, mode="clip") == rows
        )


class _Segment:
    """An inverted index over a slice of a shard."""

    def __init__(self, rows: pa.Table):
        self.ids = rows["vec_id"].to_numpy()
        terms = pc.list_flatten(rows["terms"]).to_numpy()
        weights = pc.list_flatten(rows["weights"]).to_numpy()
        row_indices = np.repeat(
            np.arange(len(rows)), pc.list_value_length(rows["terms"]).to_numpy()
        )
        order = np.argsort(terms, kind="stable")
        by_term = np.split(order, run_starts(terms[order]))[1:]
        self.postings = {
            int(terms[idx[0]]): _PostingList(row_indices[idx], weights[idx], len(rows))
            for idx in by_term
        }

    def above(
        self, query: dict[int, int], to_beat: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of rows whose score exceeds the threshold `to_beat`."""
        matches = [
            (self.postings[term], weight)
            for term, weight in query.items()
            if weight and term in self.postings
        ]
        matches.sort(key=lambda pair: pair[0].bound(pair[1]))
        cumulative_bounds = [
            0,
            *accumulate(postings.bound(weight) for postings, weight in matches),
        ]
        num_non_essential = sum(bound <= to_beat for bound in cumulative_bounds[1:])
        # Fall back to arbitrary-precision Python integers if the sums could overflow int64.
        score_range = sum(
            abs(weight) * (postings.most - postings.least)
            for postings, weight in matches
        )
        scores = np.zeros(
            len(self.ids), np.int64 if score_range <= MAX_SCORE else object
        )
        for postings, weight in matches[num_non_essential:]:
            postings.traverse(scores, weight)
        candidates = np.flatnonzero(
            scores > to_beat - cumulative_bounds[num_non_essential]
        )
        scores = scores[candidates]
        while num_non_essential and len(candidates):
            num_non_essential -= 1
            postings, weight = matches[num_non_essential]
            scores += weight * postings.probe(candidates).astype(
                scores.dtype, copy=False
            )
            competitive = np.flatnonzero(
                scores > to_beat - cumulative_bounds[num_non_essential]
            )
            candidates = candidates.take(competitive)
            scores = scores.take(competitive)
        return self.ids[candidates], scores.clip(-MAX_SCORE, MAX_SCORE).astype(np.int64)


def _iter_segments(rows: pa.Table, size: int) -> Iterator[_Segment]:
    rows, start = rows.sort_by("vec_id"), 0
    while start < len(rows):
        yield _Segment(rows[start : start + size])
        start, size = start + size, 4 * size


def _search_segments(
    segments: list[_Segment], query_id: int, query: dict[int, int], k: int
) -> tuple[np.ndarray, np.ndarray]:
    ids = scores = np.empty(0, np.int64)
    for segment in segments:
        # Ids increase across segments, so a row that ties with the k-th best score cannot displace it.
        new_ids, new_scores = segment.above(
            query, int(scores[-1]) if len(scores) == k else -math.inf
        )
        not_self_match = new_ids != query_id
        ids = np.append(ids, new_ids[not_self_match])
        scores = np.append(scores, new_scores[not_self_match])
        top_indices = np.argsort(-scores, kind="stable")[:k]
        ids = ids[top_indices]
        scores = scores[top_indices]
    return ids, scores


def quantize(vector: Column | str, scale: float) -> Column:
    """Map each dimension to floor(scale * x). Return null if the vector is null or has a null or non-finite value."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    all_finite = forall(scaled, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    dimensions = transform(vector, lambda _, i: i)
    return when(
        all_finite, map_from_arrays(dimensions, transform(scaled, lambda x: floor(x)))
    )


def _to_sparse_vectors(df: DataFrame) -> DataFrame:
    weights = transform(
        map_values("weights"), lambda weight: coalesce(weight.cast("long"), lit(0))
    )
    terms = map_keys("weights").cast("array<long>").alias("terms")
    valid_df = with_column_evaluated_once(
        df.select("vec_id", "weights"), "weights", col("weights")
    ).dropna()
    return valid_df.select(col("vec_id").cast("long"), terms, weights.alias("weights"))


def top_k(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    shard_postings: int = SHARD_POSTINGS,
    block_queries: int = BLOCK_QUERIES,
    first_segment: int = FIRST_SEGMENT_ROWS,
) -> DataFrame:
    """Return up to `k` corpus rows with the highest inner product for each query, excluding rows with the query's id.

    Both inputs need `vec_id` and `weights`, a map from integer terms to integer weights; other columns are ignored.
    The result has `query_id`, a 1-based `rank`, `vec_id` and `score`. Ties resolve to the smaller id. Missing terms and
    null weights count as 0, so a row without terms scores 0. Rows and queries with a null id or map are skipped.
    Scores that overflow 64 bits are clamped to plus or minus `MAX_SCORE`. Duplicate corpus rows are separate
    candidates. Identical queries are deduplicated, and different queries that share an id are ranked independently.
    The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    corpus = _to_sparse_vectors(corpus)
    queries = _to_sparse_vectors(queries).distinct()
    num_shards = max(
        1,
        math.ceil(
            (corpus.agg(F.sum(F.size("terms") + 1)).first()[0] or 0) / shard_postings
        ),
    )
    cores_per_shard = corpus.sparkSession.sparkContext.defaultParallelism // num_shards
    num_queries = queries.count()
    num_blocks = max(
        1, math.ceil(num_queries / block_queries), min(cores_per_shard, num_queries)
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        segments = list(_iter_segments(shard, first_segment))
        results = [np.empty((4, 0), np.int64)]
        for query in block.to_pylist():
            ids, scores = _search_segments(
                segments,
                query["vec_id"],
                dict(zip(query["terms"], query["weights"])),
                k,
            )
            results.append(
                np.stack(
                    np.broadcast_arrays(query["vec_id"], query["query"], ids, scores)
                )
            )
        return pa.table(
            list(np.hstack(results)), ["query_id", "query", "vec_id", "score"]
        )

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        df = df.withColumn(
            bucket_col,
            pmod(xxhash64("vec_id", "weights"), lit(num_buckets)).cast("int"),
        )
        df = df.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        # Cost scales with the number of row-query pairs, not data size, so small partitions must not be coalesced.
        return df.repartition(max(shuffle_partitions, num_blocks), "shard", "block")

    shuffle_partitions = int(
        corpus.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    queries = bucket_and_replicate(
        queries.withColumn("query", xxhash64("terms", "weights")),
        "block",
        num_blocks,
        "shard",
        num_shards,
    )
    grouped = bucket_and_replicate(
        corpus, "shard", num_shards, "block", num_blocks
    ).groupBy("shard", "block")
    grouped = grouped.cogroup(queries.groupBy("shard", "block"))
    candidates = grouped.applyInArrow(
        search_shard, "query_id long, query long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "query").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
