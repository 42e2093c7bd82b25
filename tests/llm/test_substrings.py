import random
from collections import Counter

import pytest

from postroom.llm import queries, queries_sql
from postroom.llm.substrings import level_lengths, remove_repeated_passages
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


def brute_force_substrings(rows: list[dict], window: int) -> list[dict]:
    texts = [words_of(row["text"]) for row in rows]
    ngrams_per_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in texts
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    results = []
    for row, words, ngrams in zip(rows, texts, ngrams_per_doc):
        removed = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        deduped_text = row["text"] and " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        results.append(
            {
                "doc_id": row["doc_id"],
                "text": deduped_text,
                "n_words": len(words),
                "n_removed": len(removed),
            }
        )
    return results


def test_level_lengths_double_up_to_window_size():
    assert [level_lengths(window, 8) for window in (35, 64, 7)] == [
        [9, 18, 35],
        [8, 16, 32, 64],
        [7],
    ]


@pytest.mark.parametrize("window, shortest", [(35, 8), (11, 1), (1, 8)])
def test_remove_repeated_passages_matches_brute_force(spark, window, shortest):
    shared = generate_words(0, 80)
    rng = random.Random(1)
    texts = [
        generate_words(1, 20) + shared[:35] + generate_words(2, 5),
        shared[:35],
        generate_words(3, 9) + shared[40:74] + generate_words(4, 9),
        shared[40:74] + ["differs"],
        # Each half of this window is duplicated elsewhere, but the full window is unique.
        shared[:18] + shared[40:58],
        generate_words(5, 40) * 2,
        ["again"] * 36,
        generate_words(6, 30_000) + shared[:36],
        *[rng.choices("ab", k=150) for _ in range(20)],
    ]
    rows = make_documents([" \n".join(words) for words in texts] + EDGE_CASE_TEXTS)
    duplicate_row = {"doc_id": None, "text": " ".join(generate_words(7, 35))}
    rows += [
        duplicate_row,
        duplicate_row,
        {"doc_id": 0, "text": " ".join(generate_words(8, 50))},
    ]
    result = remove_repeated_passages(
        documents(spark, rows), window, True, shortest, block_bytes=20_000
    )
    assert_same_rows(
        collect_sorted_rows(result.select("doc_id", "text", "n_words", "n_removed")),
        brute_force_substrings(rows, window),
    )


def test_reports_removed_spans_and_preserves_whitespace_and_other_columns(spark):
    docs = documents(
        spark, make_documents([" a\tb  x y z\nc \n", "x y z", "d\nx y z", None, ""])
    )
    result = remove_repeated_passages(docs, window=3)
    rows = collect_sorted_rows(result, "doc_id")
    assert [row["text"] for row in rows] == [" a\tb  c \n", "", "d\n", None, ""]
    spans = [
        [(span["start"], span["end"]) for span in row["removed_spans"]] for row in rows
    ]
    assert spans == [[(2, 5)], [(0, 3)], [(1, 4)], [], []]
    assert {row["block"] for row in rows} == {"mine"} and result.columns.count(
        "n_words"
    ) == 1


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark):
    result = queries.repeated_passages(spark, data_dir("sf0.001"))
    assert_scalable_plan(result)
    assert_same_rows(
        collect_sorted_rows(result),
        read_table_rows("sf0.001", "documents", queries_sql.REPEATED_PASSAGES),
    )
