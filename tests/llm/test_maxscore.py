import math
import random

import pyarrow as pa
import pytest

from postroom.llm import maxscore, queries, queries_sql
from tests.llm.corpora import read_table_rows, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    assert_scalable_plan,
    data_dir,
    evaluate,
    create_df,
    collect_sorted_rows,
)

SPARSE_VECTORS = {"vec_id": "bigint", "weights": "map<int, bigint>"}


def brute_force_top_k(rows: list[dict], query_rows: list[dict], k: int) -> list[dict]:
    results = []
    for query in query_rows:
        candidates = [row for row in rows if row["vec_id"] != query["vec_id"]]
        terms = query["weights"].items()
        scores = [
            sum(weight * (row["weights"].get(term) or 0) for term, weight in terms)
            for row in candidates
        ]
        scores = [
            max(-maxscore.MAX_SCORE, min(score, maxscore.MAX_SCORE)) for score in scores
        ]
        ranked = sorted(
            (-score, row["vec_id"]) for score, row in zip(scores, candidates)
        )
        for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1):
            results.append(
                {
                    "query_id": query["vec_id"],
                    "rank": rank,
                    "vec_id": vec_id,
                    "score": -neg_score,
                }
            )
    return results


@pytest.mark.parametrize(
    "terms, filled, least, most",
    [(12, 12, -3, 3), (200, 6, 1, 9), (30, 4, -9, -1), (3, 3, -(2**31), 2**31)],
)
def test_top_k_matches_brute_force(spark, terms, filled, least, most):
    rng = random.Random(terms)
    rows = [
        {
            "vec_id": i,
            "weights": {
                term: rng.randint(least, most)
                for term in rng.sample(range(terms), filled)
            },
        }
        for i in range(400)
    ]
    duplicates = [
        {"vec_id": 1000 + i, "weights": rows[0]["weights"]} for i in range(150)
    ]
    rows.append({"vec_id": -4, "weights": {0: 2**62, 1: -(2**62)}})
    rows += [
        *duplicates,
        rows[7],
        {"vec_id": -1, "weights": {}},
        {"vec_id": -2, "weights": {0: None}},
    ]
    query_rows = rows[:400:20] + [
        rows[-2],
        {"vec_id": 5000, "weights": {0: 5, 1: -5, 999: 1}},
    ]
    invalid_rows = [{"vec_id": None, "weights": {0: 99}}, {"vec_id": -3}]
    input_dfs = [
        with_conflicting_columns(
            create_df(spark, SPARSE_VECTORS, records + invalid_rows)
        )
        for records in (rows, query_rows + query_rows[:1])
    ]
    result = maxscore.top_k(
        *input_dfs, k=5, shard_postings=1500, block_queries=8, first_segment=4
    )
    assert_same_rows(
        collect_sorted_rows(result), brute_force_top_k(rows, query_rows, 5)
    )


def test_non_essential_posting_lists_are_not_traversed(monkeypatch):
    common = [[1]] * 99
    table = pa.table(
        {
            "vec_id": range(100),
            "terms": [[0, 1], *common],
            "weights": [[50, 1], *common],
        }
    )
    segment = maxscore._Segment(table)
    probed_rows = []
    original_probe = segment.postings[1].probe
    monkeypatch.setattr(segment.postings[1], "traverse", None)
    monkeypatch.setattr(
        segment.postings[1],
        "probe",
        lambda rows: probed_rows.extend(rows) or original_probe(rows),
    )
    ids, scores = segment.above({0: 1, 1: 1}, to_beat=10)
    assert (ids.tolist(), scores.tolist(), probed_rows) == ([0], [51], [0])


def test_top_k_handles_fewer_than_k_rows_and_empty_input(spark):
    rows = [{"vec_id": i, "weights": {0: i - 1}} for i in range(3)]
    small_df = create_df(spark, SPARSE_VECTORS, rows)
    empty_df = create_df(spark, SPARSE_VECTORS, [])
    assert_same_rows(
        collect_sorted_rows(maxscore.top_k(small_df, small_df, 5)),
        brute_force_top_k(rows, rows, 5),
    )
    assert (
        maxscore.top_k(empty_df, small_df, 5).count()
        == maxscore.top_k(small_df, empty_df, 5).count()
        == 0
    )


def test_quantize_handles_edge_cases(spark):
    vectors = [
        [0.5, -0.001, 0.0],
        [],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [2.0**40],
        [3e38],
    ]
    quantized = evaluate(
        spark, lambda vector: maxscore.quantize(vector, 256), vectors, "array<float>"
    )
    assert quantized == [
        [(0, 128), (1, -1), (2, 0)],
        [],
        None,
        None,
        None,
        None,
        [(0, 2**48)],
        [(0, 2**63 - 1)],
    ]


def test_query_matches_reference_sql(spark):
    result = queries.best_inner_products(spark, data_dir("sf0.1"))
    assert_scalable_plan(result)
    assert_same_rows(
        collect_sorted_rows(result),
        read_table_rows("sf0.1", "embeddings", queries_sql.BEST_INNER_PRODUCTS),
    )
