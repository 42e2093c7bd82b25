import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from postroom.llm import queries
from postroom.llm.katz import KatzModel, good_turing_discounts, train_katz
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents,
    read_table_rows,
    words_of,
)
from tests.support import assert_same_rows, data_dir, collect_sorted_rows

BEGIN = "<begin >"
END = "<end >"
UNKNOWN = "<unknown >"
SCORE_COLUMNS = ["doc_id", "n_tokens", "n_known", "base_score", "score"]


class ReferenceKatzModel:
    """Textbook Katz backoff model implemented with in-memory dictionaries."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.following = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for start in range(order):
                    self.following[context[start:]][word] += 1
        count_histograms = [Counter() for _ in range(order)]
        for context, word_counts in self.following.items():
            count_histograms[len(context)].update(word_counts.values())
        self.discounts = [
            good_turing_discounts(histogram) for histogram in count_histograms
        ]
        self.seen, self.backoff = cache(self._seen), cache(self._backoff)

    def events(self, text: str | None) -> list[tuple[tuple[str, ...], str]]:
        tokens = (
            [BEGIN] * (self.order - 1)
            + [word.encode().lower().decode() for word in words_of(text)]
            + [END]
        )
        return [
            (tuple(tokens[i - self.order + 1 : i]), tokens[i])
            for i in range(self.order - 1, len(tokens))
        ]

    def _seen(self, context: tuple[str, ...]) -> dict[str, float]:
        word_counts = self.following[context]
        discounts = self.discounts[len(context)]
        discounted_counts = {
            word: count * discounts[min(count, 6)]
            for word, count in word_counts.items()
        }
        total = word_counts.total() + (discounted_counts == dict(word_counts))
        return {word: count / total for word, count in discounted_counts.items()}

    def _backoff(self, context: tuple[str, ...]) -> float:
        seen_probs = self.seen(context)
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in seen_probs)
            if context
            else 0
        )
        return (1 - sum(seen_probs.values())) / (1 - lower_order_mass)

    def probability(self, context: tuple[str, ...], word: str) -> float:
        if word in self.seen(context):
            return self.seen(context)[word]
        return self.backoff(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def scores(self, row: dict) -> dict:
        ngrams = self.events(row["text"])
        unigram_counts = self.following[()]
        smoothed_total = unigram_counts.total() + 0.1 * (len(unigram_counts) + 1)
        return {
            "doc_id": row["doc_id"],
            "n_tokens": len(ngrams),
            "n_known": sum(word in unigram_counts for _, word in ngrams),
            "base_score": sum(
                math.log10((unigram_counts[word] + 0.1) / smoothed_total)
                for _, word in ngrams
            ),
            "score": sum(math.log10(self.probability(*ngram)) for ngram in ngrams),
        }


def generate_zipf_texts(seed: int, count: int, max_words: int = 40) -> list[str]:
    rng = random.Random(seed)
    lengths = [rng.randint(max_words // 4, max_words) for _ in range(count)]
    return [
        " ".join(f"W{int(rng.paretovariate(0.45))}" for _ in range(length))
        for length in lengths
    ]


def test_total_discount_equals_singleton_mass():
    histogram = [0, 1000, 300, 140, 80, 50, 35]
    discounts = good_turing_discounts(histogram)
    assert discounts[1] == pytest.approx((0.6 - 0.21) / 0.79) and discounts[6] == 1
    assert sum(
        count * histogram[count] * (1 - discounts[count]) for count in range(7)
    ) == pytest.approx(1000)
    assert good_turing_discounts([0, 0, 9, 0, 0, 0, 0]) == [1.0] * 7


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_normalized_reference_model(spark, tmp_path, order):
    train_texts = (
        generate_zipf_texts(0, 300) + ["always together"] * 9 + EDGE_CASE_TEXTS
    )
    reference = ReferenceKatzModel(train_texts, order)
    vocabulary = [*reference.following[()], UNKNOWN]
    for context, _ in reference.events("W1 W1 W2 never always together"):
        assert sum(
            reference.probability(context, word) for word in vocabulary
        ) == pytest.approx(1, abs=1e-9)

    rows = make_documents(
        train_texts[-30:]
        + generate_zipf_texts(1, 30)
        + generate_zipf_texts(2, 1, 60_000)
        + ["ALWAYS apart", "É w1"]
    )
    rows += [rows[0], {"doc_id": None, "text": "w1 w2"}]
    train_katz(
        documents(spark, make_documents(train_texts)),
        str(tmp_path / "model"),
        order,
        block_bytes=10_000,
    )
    scored = collect_sorted_rows(
        KatzModel(spark, str(tmp_path / "model")).score(
            documents(spark, rows), passes=1 + order % 2
        )
    )
    assert {row["block"] for row in scored} == {"mine"}
    assert_same_rows(
        [{name: row[name] for name in SCORE_COLUMNS} for row in scored],
        [reference.scores(row) for row in rows],
    )


def test_empty_input(spark, tmp_path):
    model = train_katz(documents(spark, []), str(tmp_path / "model"))
    scored = model.score(
        documents(spark, make_documents(["all unknown"])), passes=1
    ).select(SCORE_COLUMNS)
    assert collect_sorted_rows(scored) == [
        dict(zip(SCORE_COLUMNS, [0, 3, 0, 0.0, 0.0]))
    ]
    assert model.score(documents(spark, []), passes=1).count() == 0


def test_query_matches_reference_and_beats_unigram_baseline_on_held_out_text(spark):
    rows = read_table_rows("sf0.001", "documents")
    held_out_ids = {
        row["doc_id"]
        for row in rows
        if zlib.crc32(str(row["doc_id"]).encode()) % 10 == 0
    }
    reference = ReferenceKatzModel(
        [row["text"] for row in rows if row["doc_id"] not in held_out_ids], 2
    )
    actual = collect_sorted_rows(queries.katz_scores(spark, data_dir("sf0.001")))
    assert_same_rows(
        [{name: row[name] for name in SCORE_COLUMNS} for row in actual],
        [reference.scores(row) for row in rows],
    )
    assert {row["train_tokens"] for row in actual} == {reference.following[()].total()}
    assert {row["doc_id"] for row in actual if row["held_out"]} == held_out_ids
    assert (
        sum(row["score"] - row["base_score"] for row in actual if row["held_out"]) > 0
    )
