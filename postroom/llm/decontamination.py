"""Finding benchmark items in training documents, even if edited: seed with rare n-grams, then align.

An n-gram of an item is a seed if its words would hardly meet by chance, going by their frequencies in the corpus.
How often the n-gram itself occurs does not matter, so an item stays detectable however widely it has leaked.
Passages around seeds are joined to the items by those seeds, and each distinct pair is aligned once by Smith-Waterman.
The benchmark may be of any size: only two tables of fixed size are broadcast.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    md5,
    min_by,
    size,
    struct,
    unhex,
    xxhash64,
)

from postroom.llm.bundles import pack, packed_lengths, unpack
from postroom.llm.documents import filter_by_keep_flags, doc_key, build_schema
from postroom.llm.words import (
    ALPHANUMERIC,
    Texts,
    sizes_to_bounds,
    iter_chunks,
    hash_words,
    run_starts,
    window_hashes,
)
from postroom.operators.skew import KeySplit
from postroom.sources.folders import materialize

MATCH, MISMATCH, GAP = 2, -1, -1

# Words are counted in this many slots, and seeds are sieved by as many 64-bit words: 8 MB for each table.
_NUM_SLOTS = 1 << 20

# The seeds of one passage lie within this many reaches, so neighbouring passages repeat at most a third of their words.
_PASSAGE_LENGTH_FACTOR = 4


@dataclass(frozen=True)
class LeakCriteria:
    """What is aligned, and what counts as a leak.

    A seed has `seed_words` words and either at most `seed_chance` of arising at a given place, or is among its item's
    `least_seeds` rarest. An alignment is a leak if it scores as much as `long_match` equal words, or `similarity` of
    what the whole item would and as much as `short_match` equal words. A shorter item must be there in full.
    """

    seed_words: int = 3
    seed_chance: float = 1e-8
    least_seeds: int = 4
    similarity: float = 0.5
    short_match: int = 8
    long_match: int = 13


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """The best score of a local alignment, and the half-open range of the passage's words that reaches it."""
    # A cell holds its score in the high bits and, in the low bits, the place in the passage where its alignment began.
    fresh = np.arange(len(passage) + 1)
    gaps = fresh * GAP << 32
    row, best, end = fresh, 0, 0
    for word in item:
        above, row = row, fresh.copy()
        paired = above[:-1] + np.where(passage == word, MATCH << 32, MISMATCH << 32)
        np.maximum(row[1:], np.maximum(paired, above[1:] + (GAP << 32)), out=row[1:])
        row = np.maximum.accumulate(row - gaps) + gaps
        if row[top := row.argmax()] >> 32 > best >> 32:
            best, end = int(row[top]), int(top)
    return best >> 32, best & 0xFFFFFFFF, end


def _hash_normalized_words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    return hash_words(pc.utf8_lower(texts), ALPHANUMERIC)


def _hash_to_slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 44).view(np.int64)


def _bloom_filter_bits(hashes: np.ndarray) -> np.ndarray:
    return (np.uint64(1) << (hashes & 63) | np.uint64(1) << (hashes >> 6 & 63)).view(
        np.int64
    )


def _build_slot_table(rows: DataFrame) -> np.ndarray:
    """An array from rows of a distinct slot and its value."""
    slots, values = rows.toArrow().columns
    table = np.zeros(_NUM_SLOTS, np.int64)
    table[slots.to_numpy()] = values.to_numpy()
    return table


def _tokenize_benchmark(benchmark: DataFrame) -> DataFrame:
    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_chunks(batches):
            hashes, bounds = _hash_normalized_words(rows["text"])
            slots = pa.ListArray.from_arrays(
                bounds.astype(np.int32), _hash_to_slot(hashes)
            )
            yield pa.record_batch(
                {
                    "item": rows["item"],
                    "item_words": pack(hashes, bounds),
                    "slots": slots,
                }
            )

    keyed = benchmark.select(
        struct("item_id", xxhash64("text").alias("text_hash")).alias("item"), "text"
    )
    return keyed.distinct().mapInArrow(
        split, build_schema(keyed, "item", "item_words binary, slots array<long>")
    )


def _word_frequencies(docs: DataFrame, items: DataFrame) -> np.ndarray:
    """The share of the corpus's words in each slot that the benchmark uses."""
    used = _build_slot_table(items.select(explode("slots"), lit(1)).distinct())
    # All other words are counted in slot 0, so that the counts add up to the size of the corpus.
    wanted = docs.sparkSession.sparkContext.broadcast(np.flatnonzero(used))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_SLOTS, np.int64)
        for rows in iter_chunks(batches):
            np.add.at(counts, _hash_to_slot(_hash_normalized_words(rows["text"])[0]), 1)
        own = counts[wanted.value]
        yield pa.record_batch(
            {
                "slot": np.append(wanted.value, 0),
                "words": np.append(own, counts.sum() - own.sum()),
            }
        )

    partial = (
        docs.select("text")
        .mapInArrow(count, "slot long, words long")
        .filter("words > 0")
    )
    counts = _build_slot_table(partial.groupBy("slot").sum("words"))
    return (counts / max(counts.sum(), 1)).astype(np.float32)


def _select_seeds(
    items: DataFrame, word_chances: np.ndarray, criteria: LeakCriteria
) -> DataFrame:
    shared = items.sparkSession.sparkContext.broadcast(word_chances)
    length = criteria.seed_words

    def rare_grams(words: np.ndarray) -> np.ndarray:
        if len(words) < length:
            return words[:0]
        chances = np.lib.stride_tricks.sliding_window_view(
            shared.value[_hash_to_slot(words)], length
        ).prod(axis=1, dtype=float)
        limit = np.sort(chances)[: criteria.least_seeds].max(
            initial=criteria.seed_chance
        )
        return np.unique(window_hashes(words, length)[: len(chances)][chances <= limit])

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_chunks(batches, "item_words"):
            bounds = sizes_to_bounds(packed_lengths(rows["item_words"], np.uint64))
            found = [
                rare_grams(words)
                for words in np.split(
                    unpack(rows["item_words"], np.uint64), bounds[1:-1]
                )
            ]
            seeds = np.concatenate(found)
            owners = np.repeat(np.arange(len(rows)), [len(own) for own in found])
            columns = {
                "seed": seeds.view(np.int64),
                "slot": _hash_to_slot(seeds),
                "bits": _bloom_filter_bits(seeds),
            }
            yield pa.record_batch({"item": rows["item"].take(owners), **columns})

    return items.drop("slots").mapInArrow(
        choose, build_schema(items, "item", "seed long, slot long, bits long")
    )


def _find_passage_starts(
    starts: np.ndarray, ends: np.ndarray, reach: int
) -> np.ndarray:
    """Which of these ascending spans open a passage. Overlapping ones share it, but only up to a bounded length.

    Without the bound, a page that lists a whole benchmark would be copied and aligned in full for each of its items.
    """
    apart = starts >= np.append(0, ends)[:-1]
    chain_starts = np.maximum.accumulate(np.where(apart, starts, 0))
    return run_starts(
        starts - (starts - chain_starts) % max(1, _PASSAGE_LENGTH_FACTOR * reach)
    )


def _candidate_passages(
    docs: DataFrame, seeds: DataFrame, length: int, reach: int
) -> DataFrame:
    """The stretches of each document within `reach` words of an n-gram that may be a seed, with those n-grams."""
    sieve = docs.sparkSession.sparkContext.broadcast(
        _build_slot_table(seeds.groupBy("slot").agg(bit_or("bits")))
    )

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_chunks(batches):
            hashes, bounds = _hash_normalized_words(rows["text"])
            grams = window_hashes(hashes, length)
            hits = np.flatnonzero(
                _bloom_filter_bits(grams) & ~sieve.value.take(_hash_to_slot(grams)) == 0
            )
            owners = np.searchsorted(bounds, hits, "right") - 1
            whole = hits + length <= bounds[owners + 1]
            hits, owners = hits[whole], owners[whole]
            starts, ends = np.maximum(hits - reach, bounds[owners]), np.minimum(
                hits + reach, bounds[owners + 1]
            )
            firsts = _find_passage_starts(starts, ends, reach)
            hit_bounds = np.append(firsts, len(hits)).astype(np.int32)
            starts, ends = starts[firsts], ends[hit_bounds[1:] - 1]
            yield pa.record_batch(
                {
                    "doc": rows["doc"].take(owners[firsts]),
                    "offset": starts - bounds[owners[firsts]],
                    "words": pa.array(
                        [
                            hashes[start:end].tobytes()
                            for start, end in zip(starts, ends)
                        ],
                        pa.binary(),
                    ),
                    "seeds": pa.ListArray.from_arrays(
                        hit_bounds, grams[hits].view(np.int64)
                    ),
                }
            )

    keyed = docs.select(doc_key().alias("doc"), "text")
    found = keyed.mapInArrow(
        scan, build_schema(keyed, "doc", "offset long, words binary, seeds array<long>")
    )
    return found.withColumn("passage", unhex(md5("words")))


def _candidates(passages: DataFrame, seeds: DataFrame, items: DataFrame) -> DataFrame:
    """Each distinct passage with each item that it shares a seed with, and the words of both.

    One item may have leaked into much of the corpus, so its seeds and its alignments are spread by passage.
    """
    seeded = (
        passages.select("passage", "seeds")
        .distinct()
        .select("passage", explode("seeds").alias("seed"))
    )
    met = KeySplit(seeded, ["seed"]).join(seeded, seeds, salt="passage")
    pairs = materialize(met.select("passage", "item").distinct(), "candidates")
    worded = pairs.join(passages.select("passage", "words").distinct(), "passage")
    return KeySplit(pairs, ["item"]).join(worded, items, salt="passage")


def _align(items: pa.Array, passages: pa.Array) -> pa.Array:
    words = (
        [np.frombuffer(packed.as_buffer(), np.uint64) for packed in pair]
        for pair in zip(items, passages)
    )
    kind = pa.struct({"score": pa.int64(), "start": pa.int64(), "end": pa.int64()})
    return pa.array([smith_waterman(item, passage) for item, passage in words], kind)


def _compute_leaks(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria
) -> DataFrame:
    items = materialize(_tokenize_benchmark(benchmark), "items")
    seeds = materialize(
        _select_seeds(items, _word_frequencies(docs, items), criteria), "seeds"
    )
    # An alignment that stretches further than this has paid more for gaps than the longest item can earn.
    reach = (1 + MATCH // -GAP) * (items.agg(F.max(size("slots"))).first()[0] or 0)
    passages = materialize(
        _candidate_passages(docs, seeds, criteria.seed_words, reach), "passages"
    )

    # Marked so that the filter on the score is not given an alignment of its own.
    align = arrow_udf(_align, "score long, start long, end long").asNondeterministic()
    aligned = _candidates(passages, seeds, items).select(
        "passage",
        "item",
        (MATCH * size("slots")).alias("perfect"),
        align("item_words", "words").alias("best"),
    )
    score = col("best.score")
    perfect = col("perfect")
    needed = greatest(
        criteria.similarity * perfect, least(perfect, lit(MATCH * criteria.short_match))
    )
    leaks = aligned.filter(score >= least(needed, lit(MATCH * criteria.long_match)))
    start, end = [
        (col("offset") + col(f"best.{name}")).alias(name) for name in ("start", "end")
    ]
    found = struct(score, (score / perfect).alias("similarity"), start, end)
    placed = KeySplit(passages, ["passage"]).join(
        passages.select("passage", "doc", "offset"), leaks, salt="doc"
    )
    best = placed.groupBy("doc", "item").agg(
        max_by(found, struct(score, -col("offset"))).alias("found")
    )
    return best.select("doc", "item.item_id", "found.*")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """One row for each distinct document and each item of `benchmark` (`item_id`, `text`) that has leaked into it.

    Gives `doc_id`, `item_id`, the best alignment's `score`, its `similarity` (the share of a perfect score), and the
    half-open range `start`, `end` of the document's words. Words are compared in lower case, and end at any ASCII
    character that is no letter or digit. A null or empty text matches nothing, nor does an item shorter than a seed.
    Repeated rows count once, an empty table gives no rows, and other columns are ignored.
    """
    return (
        _compute_leaks(docs, benchmark, criteria).select("doc.doc_id", "*").drop("doc")
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """For every row: `doc_id`, whether it is `contaminated` as by `find_leaks`, and by how many `n_items`.

    The `item_id`, `score` and `similarity` are those of the best scoring leak, of the smaller item id in a tie,
    and null for a clean document.
    """
    best = min_by(
        struct("item_id", "score", "similarity"),
        struct(-col("score"), "item_id", "similarity"),
    )
    leaks = (
        _compute_leaks(docs, benchmark, criteria)
        .groupBy("doc")
        .agg(F.count("*").alias("n_items"), best.alias("best"))
    )
    rows = (
        docs.select(doc_key().alias("doc"))
        .join(leaks, "doc", "left")
        .fillna({"n_items": 0})
    )
    return rows.select(
        "doc.doc_id", (col("n_items") > 0).alias("contaminated"), "n_items", "best.*"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """The rows in which `find_leaks` finds nothing, unchanged."""
    verdicts = (
        _compute_leaks(docs, benchmark, criteria)
        .select("doc", lit(False).alias("keep"))
        .distinct()
    )
    return filter_by_keep_flags(docs, materialize(verdicts, "verdicts"))
