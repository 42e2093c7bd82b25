import zlib

import pytest

from postroom.llm import queries
from postroom.llm.languages import (
    drop_rejected,
    identify_languages,
    train_language_model,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents,
    generate_words,
    read_table_rows,
)
from tests.support import (
    assert_scalable_plan,
    collect_column,
    data_dir,
    collect_sorted_rows,
)

# Synthetic languages. The second is written in two scripts.
LANGUAGE_ALPHABETS = [
    ("first", "aaeeiklmnst"),
    ("second", "oouubdgrvz"),
    ("second", "ааоовгдрст"),
]


def generate_text(alphabet: str, seed: int, num_words: int = 80) -> str:
    return " ".join(generate_words(seed, num_words, alphabet))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        {
            "doc_id": seed,
            "text": generate_text(alphabet, seed, 20 + 3 * seed),
            "lang": lang,
        }
        for lang, alphabet in LANGUAGE_ALPHABETS
        for seed in range(60)
    ]
    invalid_rows = make_documents([None, "", "123"], lang="digits") + make_documents(
        [generate_text("qxy", 0)]
    )
    return train_language_model(
        documents(spark, rows + rows[:1] * 30 + invalid_rows), sample_per_language=50
    )


def test_identifies_known_languages_and_rejects_unknown(spark, model):
    known_texts = [
        generate_text(alphabet, 999) for _, alphabet in LANGUAGE_ALPHABETS
    ] + [generate_text(LANGUAGE_ALPHABETS[0][1], 1, 30_000).upper()]
    unknown_texts = [generate_text("αβγδεζηθ", 1), generate_text("qxywhcfpae", 2)]
    rows = make_documents(
        known_texts + unknown_texts + [None, "", "12 + 3 = 🙂"], lang="misleading"
    )
    docs = documents(spark, rows + rows[:1])
    predictions = collect_sorted_rows(identify_languages(docs, model), "doc_id")[1:]
    assert sorted(set(model.languages)) == ["first", "second"]
    assert [row["lang_pred"] for row in predictions[:4]] == [
        "first",
        "second",
        "second",
        "first",
    ]
    assert {row["lang_pred"] for row in predictions[4:6]} <= {"first", "second"}
    assert {(row["lang_pred"], row["score"]) for row in predictions[6:]} == {
        ("und", 0.0)
    }
    assert [row["rejected"] for row in predictions] == [False] * 4 + [True] * 5
    assert {row["band"] for row in predictions} == {"mine"}
    accepted_df = drop_rejected(docs, model)
    assert accepted_df.columns == docs.columns and collect_column(
        accepted_df, "doc_id"
    ) == [0, 0, 1, 2, 3]


def test_prediction_uses_full_text(spark, model):
    text = (
        generate_text(LANGUAGE_ALPHABETS[0][1], 0, 30)
        + " " * 100_000
        + generate_text(LANGUAGE_ALPHABETS[1][1], 0, 3000)
    )
    assert collect_column(
        identify_languages(documents(spark, make_documents([text])), model), "lang_pred"
    ) == ["second"]


def test_breaks_ties_alphabetically(spark):
    docs = documents(
        spark,
        make_documents(["same words"], lang="b")
        + make_documents(["same words"], lang="a"),
    )
    assert collect_column(
        identify_languages(docs, train_language_model(docs)), "lang_pred"
    ) == ["a", "a"]


def test_empty_training_set_and_empty_input(spark, model):
    empty_model = train_language_model(documents(spark, []))
    assert set(
        collect_column(
            identify_languages(
                documents(spark, make_documents(EDGE_CASE_TEXTS)), empty_model
            ),
            "lang_pred",
        )
    ) == {"und"}
    assert identify_languages(documents(spark, []), model).count() == 0


def test_held_out_accuracy(spark):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows("sf0.01", "documents")
    }
    result = queries.document_languages(spark, data_dir("sf0.01"))
    assert_scalable_plan(result)
    predictions = collect_sorted_rows(result)
    assert len(predictions) == len(labels) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in predictions
    )
    held_out = [row for row in predictions if row["held_out"]]
    assert sum(
        row["lang_pred"] == labels[row["doc_id"]] for row in held_out
    ) >= 0.98 * len(held_out)
    assert sum(row["rejected"] for row in held_out) <= 0.02 * len(held_out)


def test_rejects_language_excluded_from_training(spark):
    docs = queries.read_table(spark, data_dir("sf0.01"), "documents")
    result = identify_languages(
        docs.filter("lang = 'de'"), train_language_model(docs.filter("lang != 'de'"))
    )
    rejected = collect_column(result, "rejected")
    assert sum(rejected) >= 0.9 * len(rejected)
