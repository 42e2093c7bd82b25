import random
from collections import Counter

import pytest

from postroom.llm import queries
from postroom.llm.components import connected_components
from postroom.llm.lsh_forest import LSHForest
from postroom.llm.near_duplicates import drop_near_duplicates, jaccard_join
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents,
    generate_words,
    read_table_rows,
    words_of,
)
from tests.support import (
    assert_same_rows,
    assert_scalable_plan,
    data_dir,
    collect_sorted_rows,
)


def brute_force_near_duplicates(
    rows: list[dict],
) -> tuple[list[dict], list[frozenset[int]]]:
    """Return the expected output rows and, for each input row, the row indices in its near-duplicate cluster."""
    texts = [words_of(row["text"]) for row in rows]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        for words in texts
    ]
    adjacency = [
        {
            i
            for i, right in enumerate(shingle_sets)
            if 9 * len(left & right) >= 4 * (len(left) + len(right))
        }
        for left in shingle_sets
    ]
    results, clusters = [], []
    for row, neighbours in zip(rows, adjacency):
        members = neighbours
        while (expanded := set().union(*[adjacency[i] for i in members])) != members:
            members = expanded
        min_doc_id = min(
            (rows[i]["doc_id"] for i in members if rows[i]["doc_id"] is not None),
            default=None,
        )
        counts = {"class_size": len(members), "n_links": len(neighbours) - 1}
        results.append({"doc_id": row["doc_id"], "class_id": min_doc_id, **counts})
        clusters.append(frozenset(members))
    return results, clusters


@pytest.fixture(scope="module")
def corpus() -> list[dict]:
    rng = random.Random(0)
    base = generate_words(0, 120)
    chain = generate_words(1, 400)
    boundary_words = generate_words(2, 104)
    long_doc = generate_words(3, 30_000)
    variants = [
        [f"edit{i}" if rng.random() < 0.012 else word for word in base]
        for i in range(120)
    ]
    sliding_windows = [chain[start : start + 100] for start in range(0, 300, 10)]
    # The second and third texts share 80 and 79 of the first text's 100 shingles, respectively.
    threshold_cases = [boundary_words, boundary_words[:84], boundary_words[21:]]
    shared_prefix_texts = [base[:60] + generate_words(100 + i, 40) for i in range(40)]
    texts = [
        *variants,
        *sliding_windows,
        *threshold_cases,
        *shared_prefix_texts,
        long_doc,
        long_doc[2000:],
        ["a", "b"],
        ["a", "b", "c"],
    ]
    rows = make_documents(
        [" ".join(words) for words in texts] + ["a\n\tb"] + EDGE_CASE_TEXTS
    )
    null_id_rows = [
        {"doc_id": None, "text": text}
        for text in (rows[125]["text"], "alone without an id")
    ]
    return (
        rows
        + [rows[-1], rows[130]] * 2
        + null_id_rows
        + [{"doc_id": 0, "text": "different under a shared id"}]
    )


def test_prefix_length_decreases_until_target_recall_is_met():
    assert LSHForest().prefix_length({8: 10_000}) == LSHForest().prefix_length({}) == 6
    assert LSHForest().prefix_length({8: 9_990, 5: 5, 4: 5}) == 4
    assert LSHForest(recall=0.9).prefix_length({8: 9_990, 4: 10}) == 8
    with pytest.raises(ValueError, match="cannot reach"):
        LSHForest(threshold=0.1)


def test_connected_components_on_path_and_star_graphs(spark):
    edges = spark.range(600).selectExpr(
        "id AS a", "if(id < 299, id + 1, if(id = 299, id, 450)) AS b"
    )
    labels = [
        row["component"]
        for row in collect_sorted_rows(connected_components(edges), "node")
    ]
    assert (
        labels == [labels[0]] * 300 + [labels[300]] * 300
        and labels[0] < 300 <= labels[300]
    )


def test_high_degree_node_is_distributed_across_tasks(
    spark, tiny_pieces, small_partitions
):
    edges = spark.range(1, 400).selectExpr("id AS a", "least(id - 1, 2) AS b")
    rows = collect_sorted_rows(
        connected_components(edges).selectExpr("*", "spark_partition_id() AS task"),
        "node",
    )
    assert [row["node"] for row in rows] == list(range(400)) and len(
        {row["component"] for row in rows}
    ) == 1
    assert max(Counter(row["task"] for row in rows).values()) < 200


def test_jaccard_join_matches_brute_force_when_groups_span_many_cells(
    spark, corpus, small_partitions
):
    assert_same_rows(
        collect_sorted_rows(jaccard_join(documents(spark, corpus), cell_sets=16)),
        brute_force_near_duplicates(corpus)[0],
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark, corpus):
    docs = documents(spark, corpus)
    result = drop_near_duplicates(docs)
    expected, clusters = brute_force_near_duplicates(corpus)
    retained_indices = [
        corpus.index({"doc_id": row["doc_id"], "text": row["text"]})
        for row in collect_sorted_rows(result)
    ]
    assert result.columns == docs.columns
    assert (
        len(retained_indices)
        == len({clusters[i] for i in retained_indices})
        == len(set(clusters))
    )
    assert all(
        expected[i]["doc_id"] == expected[i]["class_id"] for i in retained_indices
    )


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark):
    result = queries.near_duplicate_classes(spark, data_dir("sf0.01"))
    assert_scalable_plan(result)
    assert_same_rows(
        collect_sorted_rows(result),
        brute_force_near_duplicates(read_table_rows("sf0.01", "documents"))[0],
    )
