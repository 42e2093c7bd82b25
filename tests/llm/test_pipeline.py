import pytest

import corpus_pipeline
from postroom.sources.folders import materialize
from tests.llm.corpora import (
    DOCUMENTS,
    documents,
    generate_words,
    read_table_rows,
    words_of,
)
from tests.support import collect_column, data_dir, collect_sorted_rows, write_rows


def test_each_stage_transforms_previous_stage_output(spark):
    rows = read_table_rows("sf0.001", "documents")
    input_dir = data_dir("sf0.001")
    benchmark_texts = [item["text"] for item in read_table_rows("sf0.001", "benchmark")]
    english_words = words_of(
        " ".join(row["text"] for row in rows if row["lang"] == "en")
    )[::-1]
    original = english_words[:6000:7]
    # Pairs of (injected text, stage expected to drop it); a stage of None means the text is retained.
    cases = [
        (" ".join(original), None),
        (" ".join(english_words[1::2]), None),
        (None, "language_id"),
        ("", "language_id"),
        (" ".join(generate_words(0, 200, "αβγδεζηθ")), "language_id"),
        (" ".join(original), "near_duplicates"),
        (" ".join(original[20:]), "near_duplicates"),
        (
            " ".join(english_words[3:900:5]) + " " + benchmark_texts[0].upper(),
            "decontamination",
        ),
    ]
    injected_rows = [
        {"doc_id": 1000 + i, "text": text} for i, (text, _) in enumerate(cases)
    ]
    docs = documents(
        spark,
        rows
        + injected_rows
        + injected_rows[:1]
        + [{"text": " ".join(english_words[2:3000:11])}],
    )
    columns = docs.columns
    expected_ids = {row["doc_id"] for row in injected_rows}
    *filters, (_, mix), (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filters:
        docs = materialize(stage(spark, docs, input_dir), name)
        expected_ids -= {
            1000 + i for i, (_, dropped_by) in enumerate(cases) if dropped_by == name
        }
        filtered_rows = collect_sorted_rows(docs)
        assert docs.columns == columns
        assert {row["doc_id"] for row in filtered_rows} - set(
            range(1000)
        ) == expected_ids | {None}
    assert (
        len(filtered_rows)
        == len({row["doc_id"] for row in filtered_rows})
        > 0.8 * len(rows)
    )

    docs = materialize(mix(spark, docs, input_dir), "mixed")
    mixed_rows = collect_sorted_rows(docs)
    words_before, words_after = [
        sum(len(words_of(row["text"])) for row in stage_rows)
        for stage_rows in (filtered_rows, mixed_rows)
    ]
    assert docs.columns == columns and all(
        row["n_chars"] == len(row["text"]) for row in mixed_rows
    )
    assert (
        abs(words_after - 1.5 * words_before)
        <= len({row["source"] for row in filtered_rows}) / 2
    )

    token_rows = collect_sorted_rows(tokenize(spark, docs, input_dir), "start")
    assert [row["doc_id"] for row in token_rows] == [
        row["doc_id"] for row in mixed_rows
    ]
    assert all(
        row["start"] + row["n_tokens"] == next_row["start"]
        for row, next_row in zip(token_rows, token_rows[1:])
    )


@pytest.mark.parametrize(
    "name, expected",
    [
        ("language_id", [None, 3, 3, 4]),
        ("near_duplicates", [None, 1, 3, 4]),
        ("decontamination", [None, 1, 2, 3, 3, 4]),
        ("mixing", [None, None, 3, 3, 3, 3, 4, 4]),
        ("token_output", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, name, expected):
    metadata = {"lang": "xx", "source": "web"}
    rows = [
        {"doc_id": None, "text": " ".join(generate_words(0, 200)), "source": "web"},
        {"doc_id": 1, "text": None, **metadata},
        {"doc_id": 2, "text": ""},
        *[{"doc_id": 3, "text": " ".join(generate_words(3, 5)), **metadata}] * 2,
        {
            "doc_id": 4,
            "text": " ".join(generate_words(0, 200) * 150 + generate_words(4, 200)),
            "lang": "xx",
        },
    ]
    stage = dict(corpus_pipeline.STAGES)[name]
    assert (
        collect_column(
            stage(spark, documents(spark, rows), data_dir("sf0.001")), "doc_id"
        )
        == expected
    )


def test_empty_tables(spark, tmp_path):
    write_rows(tmp_path / "documents.parquet", DOCUMENTS, [])
    write_rows(
        tmp_path / "benchmark.parquet", {"item_id": "bigint", "text": "string"}, []
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
