import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postroom.llm import decontamination, queries
from postroom.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    contamination_report,
    drop_contaminated,
    find_leaks,
    smith_waterman,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents,
    generate_words,
    read_table_rows,
    with_conflicting_columns,
    words_of,
)
from tests.support import (
    assert_same_rows,
    assert_scalable_plan,
    collect_column,
    data_dir,
    create_df,
    collect_sorted_rows,
)

BENCHMARK_ITEM = generate_words(0, 30)


def make_benchmark_df(spark, texts: list[str | None], *extra_rows: dict):
    rows = [{"item_id": item_id, "text": text} for item_id, text in enumerate(texts)]
    return with_conflicting_columns(
        create_df(spark, {"item_id": "bigint", "text": "string"}, [*rows, *extra_rows])
    )


def reference_alignment_score(item: list[int], passage: list[int]) -> int:
    scores = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, item_word in enumerate(item, 1):
        for j, passage_word in enumerate(passage, 1):
            diagonal_score = scores[i - 1][j - 1] + (
                MATCH if item_word == passage_word else MISMATCH
            )
            scores[i][j] = max(
                0, diagonal_score, scores[i - 1][j] + GAP, scores[i][j - 1] + GAP
            )
    return max(map(max, scores))


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 4), max_size=12), st.lists(st.integers(0, 4), max_size=30)
)
def test_smith_waterman_matches_reference(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def test_detects_edited_copies_and_keeps_clean_documents(spark, small_partitions):
    leaks = [
        BENCHMARK_ITEM,
        [f"{word.upper()}," for word in BENCHMARK_ITEM],
        ["other" if i % 4 == 3 else word for i, word in enumerate(BENCHMARK_ITEM)],
        [word for i, word in enumerate(BENCHMARK_ITEM) if i % 5],
        [
            f"{word} extra" if i % 4 == 0 else word
            for i, word in enumerate(BENCHMARK_ITEM)
        ],
        BENCHMARK_ITEM[10:23],
        generate_words(1, 30_000) + BENCHMARK_ITEM,
    ]
    clean = [BENCHMARK_ITEM[:5], BENCHMARK_ITEM[::-1], [], ["too", "short"]]
    texts = [
        " ".join(generate_words(10 + i, 50) + words + generate_words(50 + i, 50))
        for i, words in enumerate(leaks + clean)
    ]
    # Two halves of a passage, each too short to match, must not be combined across documents.
    rows = make_documents(
        texts
        + [" ".join(BENCHMARK_ITEM[:8]), " ".join(BENCHMARK_ITEM[8:16])]
        + EDGE_CASE_TEXTS
    )
    rows += [
        rows[0],
        rows[8],
        {"doc_id": None, "text": texts[0]},
        {"doc_id": 1, "text": "clean under a shared id"},
    ]
    docs = documents(spark, rows)
    items = make_benchmark_df(
        spark,
        [" ".join(BENCHMARK_ITEM), "too short", None, "", "one", "x" * 70_000],
        {"text": "has no id"},
    )

    report = contamination_report(docs, items).select("doc_id", "contaminated")
    leak_flags = [row["text"] in texts[: len(leaks)] for row in rows]
    expected = [
        {"doc_id": row["doc_id"], "contaminated": is_leak}
        for row, is_leak in zip(rows, leak_flags)
    ]
    assert_same_rows(collect_sorted_rows(report), expected)
    clean_df = drop_contaminated(docs, items)
    clean_rows = [row for row, is_leak in zip(rows, leak_flags) if not is_leak]
    assert_same_rows(
        collect_sorted_rows(clean_df), collect_sorted_rows(documents(spark, clean_rows))
    )


def test_finds_offsets_of_item_present_in_every_document(
    spark, tiny_pieces, small_partitions
):
    texts = [" ".join(generate_words(i + 1, i) + BENCHMARK_ITEM) for i in range(200)]
    docs = documents(spark, make_documents(texts))
    items = make_benchmark_df(spark, [" ".join(BENCHMARK_ITEM)] * 2)
    exact_match = {"score": 60, "similarity": 1.0}
    expected = [
        {"doc_id": i, "item_id": item, **exact_match, "start": i, "end": i + 30}
        for i in range(200)
        for item in (0, 1)
    ]
    assert_same_rows(collect_sorted_rows(find_leaks(docs, items)), expected)
    assert {
        (row["n_items"], row["item_id"])
        for row in collect_sorted_rows(contamination_report(docs, items))
    } == {(2, 0)}


@pytest.fixture
def candidates(monkeypatch) -> list:
    """Capture the DataFrames of candidate passage-item pairs passed to the alignment step."""
    captured = []
    original = decontamination._candidates

    def spy(*args):
        captured.append(original(*args))
        return captured[-1]

    monkeypatch.setattr(decontamination, "_candidates", spy)
    return captured


def test_distributes_alignments_of_skewed_item_across_partitions(
    spark, tiny_pieces, small_partitions, candidates
):
    texts = [
        " ".join(generate_words(i + 1, 5) + BENCHMARK_ITEM) for i in range(120)
    ] + [" ".join(BENCHMARK_ITEM)] * 60
    leaks = find_leaks(
        documents(spark, make_documents(texts)),
        make_benchmark_df(spark, [" ".join(BENCHMARK_ITEM)]),
    )
    assert collect_column(leaks, "doc_id") == list(range(180))
    partition_sizes = collect_column(
        candidates[0]
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count(),
        "count",
    )
    assert sum(partition_sizes) == 121 and max(partition_sizes) < 60


def test_aligns_page_containing_entire_benchmark_in_short_passages(spark, candidates):
    items = [[f"item{item_id}word{i}" for i in range(20)] for item_id in range(300)]
    page = " ".join(word for words in items for word in ["question", *words])
    leaks = find_leaks(
        documents(spark, make_documents([page])),
        make_benchmark_df(spark, [" ".join(words) for words in items]),
    )
    exact_match = {"score": 40, "similarity": 1.0}
    expected = [
        {
            "doc_id": 0,
            "item_id": i,
            **exact_match,
            "start": 21 * i + 1,
            "end": 21 * i + 21,
        }
        for i in range(300)
    ]
    assert_same_rows(collect_sorted_rows(leaks), expected)
    lengths = collect_column(
        candidates[0].selectExpr("length(words) div 8 AS n_words"), "n_words"
    )
    assert max(lengths) <= 25 * 20 and len(lengths) <= 2 * len(items)


def test_empty_input(spark):
    assert (
        contamination_report(
            documents(spark, []), make_benchmark_df(spark, [" ".join(BENCHMARK_ITEM)])
        ).count()
        == 0
    )
    assert drop_contaminated(
        documents(spark, make_documents(EDGE_CASE_TEXTS)), make_benchmark_df(spark, [])
    ).count() == len(EDGE_CASE_TEXTS)


def test_query_flags_only_documents_containing_benchmark_items(spark):
    items = [
        " ".join(words_of(item["text"])[1:-1])
        for item in read_table_rows("sf0.01", "benchmark")
    ]
    texts = {
        row["doc_id"]: " ".join(words_of(row["text"]))
        for row in read_table_rows("sf0.01", "documents")
    }
    expected = sorted(
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    )
    result = queries.benchmark_leaks(spark, data_dir("sf0.01"))
    assert_scalable_plan(result)
    assert (
        expected and collect_column(result.filter("contaminated"), "doc_id") == expected
    )
