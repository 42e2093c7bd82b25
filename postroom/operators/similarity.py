"""Exact vector search within each request's mailbox. Results are hits: request_id, rank, email_id, similarity."""

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    lower,
    sqrt,
    struct,
    to_date,
    unix_date,
    when,
)

from postroom.functions.text import to_contains_pattern, empty_to_null
from postroom.functions.vectors import is_non_empty_vector
from postroom.operators.blocks import (
    NegativeSquaredDistance,
    Cosine,
    GroupedBatch,
    PairFilter,
    top_k_candidate_pairs,
)
from postroom.operators.prefilter import prefilter
from postroom.operators.ranking import top_k

HIT_COLUMNS = ["request_id", "rank", "email_id", "similarity"]

# Default number of hits, subject and body weights, and the minimum score for a hybrid search.
TOP_HITS = 5
SIMILARITY_WEIGHTS = {"subject_embedding": 0.3, "body_embedding": 0.7}
MIN_SIMILARITY = 0.1


def as_members(index: DataFrame, requests: DataFrame, *columns: str) -> DataFrame:
    """Prepare emails for `top_k_candidate_pairs`. With few requests, only those users' vectors are shuffled."""
    return prefilter(index, requests, ["user_id"]).select(
        "user_id", "email_id", *columns
    )


def as_probes(
    requests: DataFrame, *columns: Column, floor: Column | None = None
) -> DataFrame:
    """Prepare requests for `top_k_candidate_pairs`."""
    floor = lit(None) if floor is None else floor
    vector = col("query_embedding").alias("vector")
    return requests.select(
        "user_id", "request_id", *columns, vector, floor.cast("double").alias("floor")
    )


def as_hits(pairs_df: DataFrame, k: int, *tie_breakers: Column) -> DataFrame:
    """Return each request's `k` highest-scoring pairs as hits."""
    top_df = top_k(
        pairs_df, ["request_id"], [desc("score"), *tie_breakers, "email_id"], k
    )
    return top_df.withColumnRenamed("score", "similarity").select(HIT_COLUMNS)


def semantic_search(
    index: DataFrame, requests: DataFrame, k: int = TOP_HITS
) -> DataFrame:
    """Return the top `k` emails by weighted cosine similarity of subject and body.

    No threshold is applied, and a missing vector scores 0.
    """
    emails_df = as_members(index, requests, *SIMILARITY_WEIGHTS)
    return as_hits(
        top_k_candidate_pairs(
            as_probes(requests), emails_df, ["user_id"], Cosine, SIMILARITY_WEIGHTS, k
        ),
        k,
    )


class _CriteriaFilter(PairFilter):
    """Arrow version of `filters.meets_criteria` for probes with criteria (`wanted`). Their ties break newest first."""

    def __init__(self, groups: GroupedBatch):
        super().__init__(groups)
        self.emails = groups.streamed
        self.wanted = groups.held["wanted"].to_pylist()
        self.is_narrowed = np.asarray(groups.held["wanted"].is_valid())
        newest_first = pc.sort_indices(
            self.emails, [("sent_at", "descending"), ("email_id", "ascending")]
        )
        self.by_recency = np.argsort(newest_first)

    def admitted(self, probe: int, members: slice) -> np.ndarray:
        predicates = {
            "is_important": ("is_important", pc.equal),
            "from_date": ("day", pc.greater_equal),
            "to_date": ("day", pc.less_equal),
            "sender": ("sender", pc.match_like),
            "sender_domain": ("sender_domain", pc.match_like),
        }
        mask = super().admitted(probe, members)
        for criterion, (column, predicate) in predicates.items():
            if (value := self.wanted[probe][criterion]) is not None:
                mask &= np.asarray(
                    predicate(self.emails[column][members], value).fill_null(False)
                )
        return mask

    def precedence(self, probe_rows: np.ndarray, member_rows: np.ndarray) -> np.ndarray:
        return np.where(
            self.is_narrowed[probe_rows],
            self.by_recency[member_rows],
            self.by_id[member_rows],
        )


def best_matching_pairs(
    index: DataFrame, requests: DataFrame, k: int, threshold: float, is_hybrid: Column
) -> DataFrame:
    """Return about `k` scored pairs per request and task. Hybrid requests are filtered by criteria before scoring."""
    patterns = [
        to_contains_pattern(lower(empty_to_null(name))).alias(name)
        for name in ("sender", "sender_domain")
    ]
    date_bounds = [unix_date(name).alias(name) for name in ("from_date", "to_date")]
    criteria = when(is_hybrid, struct("is_important", *date_bounds, *patterns)).alias(
        "wanted"
    )
    probes_df = as_probes(requests, criteria, floor=when(is_hybrid, threshold))
    emails_df = as_members(
        index,
        requests,
        "sender",
        "sender_domain",
        "sent_at",
        "is_important",
        *SIMILARITY_WEIGHTS,
    )
    filter_cols = {name: lower(name) for name in ("sender", "sender_domain")} | {
        "day": unix_date(to_date("sent_at"))
    }
    return top_k_candidate_pairs(
        probes_df,
        emails_df.withColumns(filter_cols),
        ["user_id"],
        Cosine,
        SIMILARITY_WEIGHTS,
        k,
        _CriteriaFilter,
    )


def hybrid_search(
    index: DataFrame,
    requests: DataFrame,
    k: int = TOP_HITS,
    threshold: float = MIN_SIMILARITY,
    only_where: Column | None = None,
) -> DataFrame:
    """Return the top `k` emails that match the request's criteria and reach `threshold`, breaking ties newest first.

    Requests for which `only_where` is not true fall back to `semantic_search`, in the same pass over the vectors.
    """
    pairs_df = best_matching_pairs(
        index, requests, k, threshold, lit(True) if only_where is None else only_where
    )
    criteria = col("wanted")
    filtered_df = pairs_df.filter(criteria.isNull() | (col("score") >= threshold))
    return as_hits(
        filtered_df, k, when(criteria.isNotNull(), col("sent_at")).desc_nulls_last()
    )


def nearest_bodies(
    index: DataFrame, requests: DataFrame, k: int = TOP_HITS
) -> DataFrame:
    """Return the `k` nearest emails by Euclidean `distance` of the body embedding.

    Similarity is `1 - distance`, rounded to 3 decimals.
    """
    probes_df = as_probes(requests).filter(is_non_empty_vector("vector"))
    emails_df = as_members(index, requests, "body_embedding").filter(
        is_non_empty_vector("body_embedding")
    )
    hits_df = as_hits(
        top_k_candidate_pairs(
            probes_df,
            emails_df,
            ["user_id"],
            NegativeSquaredDistance,
            {"body_embedding": 1.0},
            k,
        ),
        k,
    )
    distance = sqrt(F.abs("similarity"))
    return hits_df.select(
        *HIT_COLUMNS[:-1],
        distance.alias("distance"),
        F.round(1 - distance, 3).alias("similarity"),
    )
