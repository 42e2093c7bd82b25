"""Approximate nearest neighbour search, for mailboxes too large to score exhaustively.

Each mailbox is the root of a tree of cells. Cells are recursively clustered by similarity until all leaves are small:
an inverted file (IVF) index (Jégou et al., 2011) with as many levels as the mailbox needs. A probe searches only
its nearest cells. The number to search (nprobe) is estimated from each parent cell's own emails, so how well the
vectors cluster affects only the speedup, not recall.
"""

import math
from collections.abc import Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, explode, least, lit, xxhash64

from postroom.functions import kmeans
from postroom.functions.matrices import (
    from_matrix,
    to_matrix,
    normalize_rows,
    vector_widths,
)
from postroom.functions.vectors import is_nonzero_vector
from postroom.operators.blocks import (
    Cosine,
    GroupedBatch,
    top_k_candidate_pairs,
    map_groups,
)
from postroom.operators.ranking import hash_fraction, top_k
from postroom.operators.similarity import (
    SIMILARITY_WEIGHTS,
    TOP_HITS,
    as_hits,
    as_members,
    as_probes,
)
from postroom.operators.skew import KeySplit
from postroom.sources.folders import materialize

# Target maximum leaf size. Larger leaves mean fewer levels and shuffles, but more pairs to score.
MAX_CELL_ROWS = 256
MAX_CHILDREN = 256
MAX_LEVELS = 5
SAMPLE_ROWS_PER_CHILD = 40

# Target recall per level: a probe searches enough child cells to cover this fraction of its true neighbours.
LEVEL_RECALL = 0.98

# nprobe is estimated from email-to-email searches. A query can be further from every email, so scale its nprobe up.
QUERY_NPROBE_FACTOR = 3

_CELL_KEY = ["user_id", "cell"]
_CHILDREN_PER_FULL_CELL = 8
_KMEANS_STEPS = 8
_TRIAL_PROBES = 256


def _directions(
    batch: pa.RecordBatch, weights: Mapping[str, float], width: int = 0
) -> np.ndarray:
    """Return, for each row, the unit vector that maximizes its weighted cosine similarity."""
    width = max(width, *(vector_widths(batch[name]).max() for name in weights))
    return normalize_rows(
        sum(
            weight * normalize_rows(to_matrix(batch[name], width))
            for name, weight in weights.items()
        )
    )


def _estimate_nprobe(sample: np.ndarray, centroids: np.ndarray, k: int) -> int:
    """Estimate how many of its nearest cells a probe must search to reach `LEVEL_RECALL` on the sample."""
    trial_probes = sample[:_TRIAL_PROBES]
    similarities = trial_probes @ sample.T
    np.fill_diagonal(similarities, -np.inf)
    neighbours = np.argpartition(-similarities, k)[:, :k]
    assignments = (sample @ centroids.T).argmax(axis=1)
    centroid_ranks = np.argsort(np.argsort(-trial_probes @ centroids.T))
    neighbour_cell_ranks = np.take_along_axis(
        centroid_ranks, assignments[neighbours], axis=1
    )
    return int(np.quantile(neighbour_cell_ranks, LEVEL_RECALL, method="higher")) + 1


def _fit_child_centroids(
    directions: np.ndarray, count: int, k: int
) -> tuple[np.ndarray, int]:
    """Return up to `count` centroids and their nprobe for a cell's sample, or no centroids if it cannot be split."""
    # Deduplicate first: identical vectors are trivial neighbours and would bias the nprobe estimate downwards.
    distinct = directions[np.sort(np.unique(directions, axis=0, return_index=True)[1])]
    sample = distinct[distinct.any(axis=1)]
    if len(sample) <= k:
        return sample[:0], 0
    centroids = normalize_rows(
        kmeans.fit(sample, min(count, len(sample) // (k + 1)), _KMEANS_STEPS)
    )
    # Keep only centroids with more than k members, so that any single child cell can supply a full result.
    centroids = centroids[
        np.bincount((sample @ centroids.T).argmax(axis=1), minlength=len(centroids)) > k
    ]
    return centroids, _estimate_nprobe(sample, centroids, k)


class CellIndex:
    """Hierarchical IVF index for top-`k` search over emails (user_id, email_id and the vector columns in `weights`).

    Building the index scans large mailboxes several times, so reuse it across probe DataFrames.
    """

    def __init__(
        self,
        emails: DataFrame,
        weights: Mapping[str, float],
        k: int,
        max_cell_rows: int = MAX_CELL_ROWS,
    ):
        self.weights = weights
        self.k = k
        self.levels: list[DataFrame] = []
        df = emails.dropna(subset="user_id").withColumn("cell", lit(0).cast("bigint"))
        leaf_dfs = []
        while len(self.levels) < MAX_LEVELS:
            oversized_cells = (
                df.groupBy(_CELL_KEY).count().filter(col("count") > max_cell_rows)
            )
            if oversized_cells.isEmpty():
                break
            split = KeySplit(df, _CELL_KEY)
            centroids = materialize(
                self._divide(df, oversized_cells, split, max_cell_rows), "cell-centres"
            )
            self.levels.append(centroids)
            leaf_df, non_leaf_df = self._partition(df, centroids, split, "email_id")
            df = self._descend(self._thin(non_leaf_df), centroids, split, "email_id")
            leaf_dfs.append(leaf_df)
        self.members = reduce(DataFrame.unionByName, leaf_dfs, df)

    def _thin(self, df: DataFrame) -> DataFrame:
        """Keep the `k` smallest ids per duplicate vector: clustering cannot split them, and the rest are never hits."""
        hashed = df.withColumn("hash", xxhash64(*self.weights))
        return top_k(
            hashed, ["hash", *_CELL_KEY, *self.weights], ["email_id"], self.k
        ).select(df.columns)

    def _divide(
        self,
        df: DataFrame,
        oversized_cells: DataFrame,
        split: KeySplit,
        max_cell_rows: int,
    ) -> DataFrame:
        """Fit child centroids for each oversized cell, using a sample proportional to its number of children."""
        weights, k = self.weights, self.k

        def fit_centroids(table: pa.Table) -> pa.Table:
            batch = table.sort_by("draw").combine_chunks().to_batches()[0]
            centroids, nprobe = _fit_child_centroids(
                _directions(batch, weights), batch["children"][0].as_py(), k
            )
            centroid_columns = {
                "child": np.arange(len(centroids)),
                "centre": from_matrix(centroids),
            }
            key_columns = {key: batch[key][: len(centroids)] for key in _CELL_KEY}
            return pa.table(
                key_columns
                | centroid_columns
                | {"visits": np.full(len(centroids), nprobe)}
            )

        target_children = ceil(
            col("count") / math.ceil(max_cell_rows / _CHILDREN_PER_FULL_CELL)
        )
        child_counts = oversized_cells.withColumn(
            "children", least(target_children, lit(MAX_CHILDREN))
        )
        candidates = split.join(df, child_counts, salt="email_id").withColumn(
            "draw", hash_fraction("cell", "email_id")
        )
        sample = candidates.filter(
            col("draw") * col("count") < col("children") * SAMPLE_ROWS_PER_CHILD
        )
        schema = "user_id string, cell bigint, child bigint, centre array<double>, visits bigint"
        return sample.groupBy(_CELL_KEY).applyInArrow(fit_centroids, schema)

    @staticmethod
    def _partition(
        df: DataFrame, centroids: DataFrame, split: KeySplit, id_col: str
    ) -> tuple[DataFrame, DataFrame]:
        """Split the rows into those in leaf cells and those in cells with children."""
        parents = centroids.filter(col("child") == 0).select(_CELL_KEY)
        return split.join(df, parents, id_col, "left_anti"), split.join(
            df, parents, id_col, "left_semi"
        )

    def _descend(
        self,
        df: DataFrame,
        centroids: DataFrame,
        split: KeySplit,
        id_col: str,
        nprobe_factor: int = 0,
    ) -> DataFrame:
        """Assign members to their nearest child cell or, given `nprobe_factor`, probes to every child they search."""
        weights = {"vector": 1.0} if nprobe_factor else self.weights
        columns = df.columns

        def assign_children(groups: GroupedBatch) -> Iterator[pa.RecordBatch]:
            vectors = _directions(
                groups.streamed, weights, vector_widths(groups.held["centre"]).max()
            )
            centroid_matrix = to_matrix(groups.held["centre"], vectors.shape[1])
            child_ids = np.asarray(groups.held["child"])
            nprobes = np.asarray(groups.held["visits"])
            for child_span, row_span in groups.spans:
                count = (
                    min(
                        nprobes[child_span.start] * nprobe_factor,
                        child_span.stop - child_span.start,
                    )
                    if nprobe_factor
                    else 1
                )
                nearest = np.argpartition(
                    -vectors[row_span] @ centroid_matrix[child_span].T, count - 1
                )[:, :count]
                nearest_child_ids = from_matrix(child_ids[child_span][nearest])
                yield groups.streamed.select(columns)[row_span].append_column(
                    "children", nearest_child_ids
                )

        schema = df.withColumn("children", lit(None).cast("array<bigint>")).schema
        keys = [*_CELL_KEY, split.piece]
        assigned = map_groups(
            split.replicate(centroids),
            split.scatter(df, id_col),
            keys,
            assign_children,
            schema,
        )
        child_cell = col("cell") * MAX_CHILDREN + col("child") + 1
        exploded = assigned.withColumn("child", explode("children")).withColumn(
            "cell", child_cell
        )
        return materialize(exploded.select(columns), "cell-rows")

    def search(
        self, probes: DataFrame, probe_id_col: str, nprobe_factor: int = 1
    ) -> DataFrame:
        """Run `top_k_candidate_pairs` on each probe's nearest cells, scaling nprobe by `nprobe_factor`."""
        df = probes.withColumn("cell", lit(0).cast("bigint"))
        leaf_dfs = []
        for centroids in self.levels:
            split = KeySplit(df, _CELL_KEY)
            leaf_df, non_leaf_df = self._partition(df, centroids, split, probe_id_col)
            df = self._descend(
                non_leaf_df, centroids, split, probe_id_col, nprobe_factor
            )
            leaf_dfs.append(leaf_df)
        routed_probes = reduce(DataFrame.unionByName, leaf_dfs, df)
        return top_k_candidate_pairs(
            routed_probes, self.members, _CELL_KEY, Cosine, self.weights, self.k
        )


def approx_semantic_search(
    index: DataFrame,
    requests: DataFrame,
    k: int = TOP_HITS,
    max_cell_rows: int = MAX_CELL_ROWS,
) -> DataFrame:
    """Approximate the hits of `semantic_search`, with exact scores, for requests with a nonzero vector."""
    cell_index = CellIndex(
        as_members(index, requests, *SIMILARITY_WEIGHTS),
        SIMILARITY_WEIGHTS,
        k,
        max_cell_rows,
    )
    probes = as_probes(requests).filter(is_nonzero_vector("vector"))
    return as_hits(cell_index.search(probes, "request_id", QUERY_NPROBE_FACTOR), k)


def approx_similar_emails(
    index: DataFrame, k: int = TOP_HITS, max_cell_rows: int = MAX_CELL_ROWS
) -> DataFrame:
    """Find each email's approximate `k` nearest neighbours in its mailbox by body embedding, with exact cosines."""
    emails = index.filter(is_nonzero_vector("body_embedding")).select(
        "user_id", "email_id", "body_embedding"
    )
    cell_index = CellIndex(emails, {"body_embedding": 1.0}, k + 1, max_cell_rows)
    requests = emails.withColumnsRenamed(
        {"email_id": "request_id", "body_embedding": "query_embedding"}
    )
    neighbours = cell_index.search(as_probes(requests), "request_id").filter(
        col("request_id") != col("email_id")
    )
    return as_hits(neighbours, k).toDF("email_id", "rank", "neighbor_id", "similarity")
