import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, spark_partition_id

from postroom.llm import queries
from postroom.llm.mixing import DataMixture, with_prefix_sum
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
    create_df,
    collect_sorted_rows,
)

WEIGHTS = {"source": "string", "weight": "double"}


def count_words_by_source(rows: list[dict]) -> Counter:
    word_counts = Counter()
    for row in rows:
        word_counts[row["source"]] += len(words_of(row["text"]))
    return word_counts


def compute_exact_targets(sizes: Counter) -> dict[str | None, Fraction]:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: [5, 2, 1][i % 3] for i, source in enumerate(sources)}, {}
    while True:
        remaining_budget = Fraction(3, 2) * sizes.total() - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        over_cap = {
            source: 2 * sizes[source]
            for source, share in shares.items()
            if share > 2 * sizes[source]
        }
        if not over_cap:
            return capped | shares
        capped, weights = capped | over_cap, {
            source: weight
            for source, weight in weights.items()
            if source not in over_cap
        }


def assert_meets_targets(shares: list[dict], rows: list[dict]) -> None:
    sizes = count_words_by_source(rows)
    expected = Counter((row["doc_id"], len(words_of(row["text"]))) for row in rows)
    assert Counter((row["doc_id"], row["size"]) for row in shares) == expected
    for source, target in compute_exact_targets(sizes).items():
        source_rows = [row for row in shares if row["source"] == source]
        assert all(
            row["source_size"] == sizes[source] and math.isclose(row["target"], target)
            for row in source_rows
        )
        assert abs(sum(row["taken"] for row in source_rows) - target) <= 0.5
        assert all(0 <= row["taken"] <= 2 * row["size"] for row in source_rows)
        assert (
            sum(row["taken"] % row["size"] > 0 for row in source_rows if row["size"])
            <= 1
        )


@pytest.fixture(scope="module")
def corpus() -> list[dict]:
    sources = ["hot"] * 6 + ["Zed", "émigré", "", None, "￿", "🙂"]
    rows = [
        {
            "doc_id": i,
            "text": " ".join(generate_words(i, i % 37)),
            "source": sources[i % 12],
        }
        for i in range(300)
    ]
    long_doc = {
        "doc_id": None,
        "text": "\n".join(generate_words(0, 20_000)),
        "source": "long",
    }
    return (
        rows
        + [rows[30]] * 40
        + make_documents(EDGE_CASE_TEXTS, source="odd")
        + make_documents([None], source="void")
        + [long_doc]
    )


def test_prefix_sum_spans_range_partitions(spark, small_partitions):
    df = spark.range(200).withColumn("part", col("id") % 10 == 0)
    actual = collect_sorted_rows(with_prefix_sum(df, ["part"], ["id"], col("id")), "id")
    expected = [
        sum(j for j in range(i) if (j % 10 == 0) == (i % 10 == 0)) for i in range(200)
    ]
    assert [row["before"] for row in actual] == expected


def test_skewed_source_is_distributed_across_tasks(
    spark, corpus, tiny_pieces, small_partitions
):
    shares = collect_sorted_rows(
        queries.standard_mix(documents(spark, corpus))
        .shares()
        .withColumn("task", spark_partition_id())
    )
    assert_meets_targets(shares, corpus)
    rows_per_task = Counter(row["task"] for row in shares if row["source"] == "hot")
    assert max(rows_per_task.values()) < rows_per_task.total() / 2


def test_sources_meet_targets_regardless_of_partitioning(
    spark, corpus, small_partitions
):
    docs = documents(spark, corpus)
    mixture = queries.standard_mix(docs)
    shares = collect_sorted_rows(mixture.shares())
    mixed_df = mixture.documents()
    assert_meets_targets(shares, corpus)
    assert_same_rows(
        collect_sorted_rows(
            queries.standard_mix(documents(spark, corpus[::-1]).coalesce(1)).shares()
        ),
        shares,
    )

    assert mixed_df.columns == docs.columns
    actual_counts = Counter()
    expected_counts = Counter()
    texts = {(row["doc_id"], row["source"]): row["text"] for row in corpus}
    for row in collect_sorted_rows(mixed_df):
        assert (
            texts[row["doc_id"], row["source"]].startswith(row["text"])
            and row["size"] == "mine"
        )
        actual_counts[row["doc_id"], row["source"]] += len(words_of(row["text"]))
    for row in shares:
        expected_counts[row["doc_id"], row["source"]] += row["taken"]
    assert actual_counts == expected_counts


def test_upsampling_stops_at_max_epochs_and_excludes_unweighted_sources(spark):
    rows = make_documents(["a b c", "d e"], source="wanted") + make_documents(
        ["f g h i j"], source="other"
    )
    weights_df = create_df(
        spark,
        WEIGHTS,
        [{"source": "wanted", "weight": 1.0}, {"source": "absent", "weight": 9.0}],
    )
    mixed_df = DataMixture(
        documents(spark, rows), weights_df, volume=10, max_epochs=3
    ).documents()
    assert Counter(row["text"] for row in collect_sorted_rows(mixed_df)) == {
        "a b c": 3,
        "d e": 3,
    }


def test_empty_input(spark):
    mixture = queries.standard_mix(documents(spark, []))
    assert mixture.shares().count() == mixture.documents().count() == 0


def test_query_meets_targets(spark):
    result = queries.source_mix(spark, data_dir("sf0.01"))
    assert_scalable_plan(result)
    assert_meets_targets(
        collect_sorted_rows(result), read_table_rows("sf0.01", "documents")
    )
