"""Check that approximate results match brute-force results within their stated error bounds."""

from collections import defaultdict

import numpy as np
import pytest

from postroom.operators import neighbours
from postroom.operators.similarity import as_probes
from postroom.queries import lake, lake_sql, search_sql
from postroom.schemas import EMAIL_INDEX, SEARCH_REQUESTS
from postroom.sources.tables import Tables
from tests.samples import make_index_row, make_search_request
from tests.support import data_dir, create_df, collect_sorted_rows, query_duckdb


def test_distinct_counts_are_within_five_percent(spark):
    input_dir = data_dir("sf0.1")
    estimates = collect_sorted_rows(lake.approx_distinct_senders(spark, input_dir))
    exact_rows = query_duckdb(
        input_dir, lake_sql.DISTINCT_SENDERS + " ORDER BY email_date"
    )
    for estimate, exact in zip(estimates, exact_rows, strict=True):
        assert (estimate["email_date"], estimate["total_emails"]) == (
            exact["email_date"],
            exact["total_emails"],
        )
        for name in ("distinct_senders", "active_mailboxes", "week_senders"):
            assert estimate[name] == pytest.approx(
                exact[name], rel=0.05, abs=2 if exact[name] else 0
            )


def test_lag_quantile_rank_error_is_within_half_a_percent(spark):
    input_dir = data_dir("sf0.1")
    exact_rows = query_duckdb(input_dir, lake_sql.INGEST_LAGS + " ORDER BY 1")
    for estimate, exact in zip(
        collect_sorted_rows(lake.approx_ingest_lag(spark, input_dir)),
        exact_rows,
        strict=True,
    ):
        lags = np.array(exact["lags"])
        assert (estimate["email_count"], estimate["max_seconds"]) == (
            len(lags),
            lags.max(),
        )
        for name, quantile in {
            "p50_seconds": 0.5,
            "p95_seconds": 0.95,
            "p99_seconds": 0.99,
        }.items():
            assert (lags < estimate[name]).sum() <= (quantile + 0.005) * len(lags) + 1
            assert (lags <= estimate[name]).sum() >= (quantile - 0.005) * len(lags) - 1


def recall_by_user(
    results: list[tuple], exact_scores: dict, user_by_query: dict
) -> dict:
    """Validate (query ID, rank, hit ID, similarity) rows against exact scores and return recall@5 per user."""
    hits = defaultdict(list)
    relevance = defaultdict(list)
    for query_id, _, hit_id, similarity in sorted(results):
        assert similarity == pytest.approx(exact_scores[query_id][hit_id], abs=1e-8)
        hits[query_id].append((-similarity, hit_id))
    for query_id, candidates in exact_scores.items():
        top_scores = sorted(candidates.values())[-5:]
        assert hits[query_id] == sorted(set(hits[query_id])) and len(
            hits[query_id]
        ) == len(top_scores)
        relevance[user_by_query[query_id]] += [
            candidates[hit_id] >= top_scores[0] - 1e-9 for _, hit_id in hits[query_id]
        ]
    return {user_id: np.mean(values) for user_id, values in relevance.items() if values}


def similar_email_recall(index_df, max_cell_rows: int) -> dict:
    vectors_by_user = defaultdict(dict)
    exact_scores = {}
    for row in collect_sorted_rows(
        index_df.select("email_id", "user_id", "body_embedding"), "email_id"
    ):
        if row["user_id"] is not None and any(row["body_embedding"] or []):
            vectors_by_user[row["user_id"]][row["email_id"]] = row[
                "body_embedding"
            ] / np.linalg.norm(row["body_embedding"])
    for vectors in vectors_by_user.values():
        matrix = np.array(list(vectors.values()))
        for email_id, cosines in zip(vectors, matrix @ matrix.T):
            exact_scores[email_id] = {
                other_id: cosine
                for other_id, cosine in zip(vectors, cosines)
                if other_id != email_id
            }
    user_by_email = {
        email_id: user_id
        for user_id, vectors in vectors_by_user.items()
        for email_id in vectors
    }
    result = neighbours.approx_similar_emails(index_df, max_cell_rows=max_cell_rows)
    return recall_by_user(result.collect(), exact_scores, user_by_email)


def test_similar_emails_are_exact_in_small_mailboxes(spark):
    recalls = similar_email_recall(
        Tables(spark, data_dir("sf0.01"))["email_index"], neighbours.MAX_CELL_ROWS
    )
    assert set(recalls.values()) == {1}


def test_similar_email_recall_in_multi_cell_mailboxes(spark):
    index_df = Tables(spark, data_dir("sf0.1"))["email_index"]
    assert (
        not index_df.groupBy("user_id")
        .count()
        .filter(f"count > {4 * neighbours.MAX_CELL_ROWS}")
        .isEmpty()
    )
    assert min(similar_email_recall(index_df, neighbours.MAX_CELL_ROWS).values()) >= 0.9


def test_similar_email_recall_with_unclustered_and_duplicate_vectors(spark):
    vectors = np.random.default_rng(6).normal(size=(900, 16))
    vectors[::3] = vectors[0]
    emails = [
        make_index_row(f"e{n:03}", body_embedding=vector.tolist())
        for n, vector in enumerate(vectors)
    ]
    assert (
        similar_email_recall(create_df(spark, EMAIL_INDEX, emails), 128)["ann"] >= 0.9
    )


def test_cells_split_recursively_and_search_prunes_most_candidates(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_CHILDREN", 6)
    rng = np.random.default_rng(7)
    vectors = np.repeat(rng.normal(size=(40, 32)), 50, axis=0) + rng.normal(
        scale=0.1, size=(2000, 32)
    )
    index_df = create_df(
        spark,
        EMAIL_INDEX,
        [
            make_index_row(f"e{n:04}", body_embedding=v.tolist())
            for n, v in enumerate(vectors)
        ],
    )
    cell_index = neighbours.CellIndex(
        index_df.select("user_id", "email_id", "body_embedding"),
        {"body_embedding": 1.0},
        5,
        128,
    )
    assert len(cell_index.levels) > 1 and cell_index.members.count() == 2000
    probe_df = as_probes(
        create_df(
            spark,
            SEARCH_REQUESTS,
            [make_search_request(1, query_embedding=vectors[0].tolist())],
        )
    )
    cell_index.k = 2000
    scored_ids = {
        row.email_id for row in cell_index.search(probe_df, "request_id").collect()
    }
    assert "e0000" in scored_ids and len(scored_ids) < 500


def test_approximate_search_recall_in_multi_cell_mailboxes(spark):
    tables = Tables(spark, data_dir("sf0.1"))
    requests = collect_sorted_rows(tables["search_requests"])
    user_by_request = {
        row["request_id"]: row["user_id"]
        for row in requests
        if any(row["query_embedding"] or [])
    }
    exact_scores = defaultdict(dict)
    for pair in query_duckdb(tables.folder, search_sql.ALL_SCORES):
        if pair["request_id"] in user_by_request:
            exact_scores[pair["request_id"]][pair["email_id"]] = pair["similarity"]
    result = neighbours.approx_semantic_search(
        tables["email_index"], tables["search_requests"]
    )
    assert (
        min(recall_by_user(result.collect(), exact_scores, user_by_request).values())
        >= 0.9
    )


@pytest.mark.parametrize("with_direction", [0, 3, 60])
def test_approximate_search_returns_k_hits_when_most_vectors_are_missing(
    spark, with_direction
):
    vectors = [[1.0, float(n)] for n in range(with_direction)] + [
        [0.0, 0.0],
        [],
        None,
    ] * 40
    index_df = create_df(
        spark,
        EMAIL_INDEX,
        [make_index_row(f"e{n:03}", body_embedding=v) for n, v in enumerate(vectors)],
    )
    requests_df = create_df(
        spark,
        SEARCH_REQUESTS,
        [
            make_search_request(1, query_embedding=[1.0, 0.0]),
            make_search_request(2, query_embedding=[]),
        ],
    )
    hits = collect_sorted_rows(
        neighbours.approx_semantic_search(index_df, requests_df, max_cell_rows=32)
    )
    assert (
        len({hit["email_id"] for hit in hits}) == len(hits) == 5
        and hits[0]["email_id"] == "e000"
    )
