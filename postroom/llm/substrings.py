"""Substring deduplication: remove passages that occur more than once in a corpus, found by level-wise doubling.

A window of words can repeat only if both of its halves do, so only the shortest windows are counted exhaustively.
Each later level combines two repeated windows into a candidate about twice as long and counts only those, until the
full length is reached or no candidates remain. For a 35-word window, the level lengths are 9, 18 and 35.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from postroom.llm.bundles import (
    BLOCK_BYTES,
    assign_block,
    bundle,
    count_blocks,
    pack,
    assign_shards,
    packed_lengths,
    unpack,
)
from postroom.llm.documents import nest_row, build_schema
from postroom.llm.words import (
    WordSequence,
    sizes_to_bounds,
    chunk_ranges,
    combine_hashes,
    hash_words,
    merge_spans,
    span_mask,
    window_hashes,
    remaining_word_counts,
)

_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"
_CANDIDATE_SCHEMA = "shard long, block long, prints binary"


def level_lengths(window: int, min_length: int) -> list[int]:
    """Return ascending level lengths by halving `window`, rounding up, while the result is at least `min_length`."""
    lengths = [window]
    while lengths[0] > 1 and (half := (lengths[0] + 1) // 2) >= min_length:
        lengths.insert(0, half)
    return lengths


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


class _WindowLevel:
    """Finds repeated windows of one length. `lengths` lists the lengths of all levels up to and including this one."""

    def __init__(self, lengths: Sequence[int], is_last: bool):
        self.lengths = lengths
        self.length = lengths[-1]
        # Within a shard, 32-bit fingerprints suffice before the last level: a collision only delays pruning.
        self.print_type = np.uint64 if is_last else np.uint32

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        keys = window_hashes(hashes, self.lengths[0])
        for prev_length, length in zip(self.lengths, self.lengths[1:]):
            keys = combine_hashes(keys, np.roll(keys, prev_length - length))
        return keys

    def repeated(self, candidates: DataFrame) -> DataFrame:
        """Return each block's candidate fingerprints that occur at least twice in the corpus."""

        def find_duplicates(rows: pa.Table) -> pa.Table:
            fingerprints = unpack(rows["prints"], self.print_type)
            ordered = np.sort(fingerprints)
            is_duplicate = _is_in(
                fingerprints, ordered[1:][ordered[1:] == ordered[:-1]]
            )
            block_ids = np.repeat(
                rows["block"].to_numpy(),
                packed_lengths(rows["prints"], self.print_type),
            )
            return bundle(
                "block", block_ids[is_duplicate], {"prints": fingerprints[is_duplicate]}
            )

        return candidates.groupBy("shard").applyInArrow(
            find_duplicates, "block long, prints binary"
        )

    def survivors(self, keys: np.ndarray, repeated: pa.Table) -> np.ndarray:
        return _is_in(
            keys.astype(self.print_type), unpack(repeated["prints"], self.print_type)
        )

    def candidates(self, keys: np.ndarray, docs: pa.Table, num_shards: int) -> pa.Table:
        """Partition a block's window keys by shard, keeping at most two copies of each (enough to detect a repeat)."""
        keys = np.sort(keys)
        keys = np.concatenate([keys[:2], keys[2:][keys[2:] != keys[:-2]]])
        columns = {"prints": keys.astype(self.print_type)}
        return bundle(
            "shard",
            assign_shards(keys, num_shards),
            columns,
            block=docs["block"][0].as_py(),
        )


def _all_windows(blocks: DataFrame, level: _WindowLevel, num_shards: int) -> DataFrame:
    def generate_candidates(docs: pa.Table) -> pa.Table:
        hashes, bounds = hash_words(docs["text"])
        return level.candidates(
            level.keys(hashes)[remaining_word_counts(bounds) >= level.length],
            docs,
            num_shards,
        )

    return blocks.groupBy("block").applyInArrow(generate_candidates, _CANDIDATE_SCHEMA)


def _doubled_windows(
    blocks: DataFrame,
    repeated: DataFrame,
    prev_level: _WindowLevel,
    level: _WindowLevel,
    num_shards: int,
) -> DataFrame:
    shift = level.length - prev_level.length

    def generate_candidates(docs: pa.Table, repeated_halves: pa.Table) -> pa.Table:
        if not len(repeated_halves):
            return level.candidates(np.empty(0, np.uint64), docs, num_shards)
        hashes, bounds = hash_words(docs["text"])
        keys = prev_level.keys(hashes)
        is_repeated = prev_level.survivors(keys, repeated_halves)
        starts = np.flatnonzero(
            is_repeated
            & np.roll(is_repeated, -shift)
            & (remaining_word_counts(bounds) >= level.length)
        )
        return level.candidates(
            combine_hashes(keys[starts], keys[starts + shift]), docs, num_shards
        )

    return (
        blocks.groupBy("block")
        .cogroup(repeated.groupBy("block"))
        .applyInArrow(generate_candidates, _CANDIDATE_SCHEMA)
    )


def _remove_words(
    texts: pa.ChunkedArray, is_removed: np.ndarray, single_spaces: bool
) -> pa.Array:
    """Remove the flagged words and their trailing whitespace from the texts."""
    words = WordSequence(texts)
    if single_spaces:
        starts = words.starts[~is_removed]
        ends = words.ends[~is_removed]
        data = words.data.copy()
        data[ends] = ord(" ")
        bounds = sizes_to_bounds(ends + 1 - starts)[
            np.searchsorted(starts, words.offsets)
        ]
        return pc.ascii_rtrim(
            pack(data[span_mask(starts, ends + 1, len(data))], bounds).cast(
                pa.string()
            ),
            " ",
        )
    next_starts = np.minimum(
        np.append(words.starts[1:], len(words.data)),
        np.repeat(words.offsets[1:] - 1, words.counts),
    )
    starts = words.starts[is_removed]
    ends = next_starts[is_removed]
    bounds = (
        words.offsets
        - sizes_to_bounds(ends - starts)[np.searchsorted(starts, words.offsets)]
    )
    padded_texts = pack(words.data[~span_mask(starts, ends, len(words.data))], bounds)
    return pc.binary_slice(padded_texts, 0, -1).cast(pa.string())


def _deduplicate_block(
    docs: pa.Table, repeated: pa.Table, level: _WindowLevel, single_spaces: bool
) -> pa.Table:
    texts = docs["text"]
    hashes, bounds = hash_words(texts)
    starts = np.flatnonzero(
        level.survivors(level.keys(hashes), repeated)
        & (remaining_word_counts(bounds) >= level.length)
    )
    starts, ends = merge_spans(starts, starts + level.length)
    is_removed = span_mask(starts, ends, len(hashes))
    cleaned_chunks = [
        _remove_words(
            texts[rows],
            is_removed[bounds[rows.start] : bounds[rows.stop]],
            single_spaces,
        )
        for rows in chunk_ranges(texts)
    ]
    span_bounds = np.searchsorted(starts, bounds)
    doc_starts = np.repeat(bounds[:-1], np.diff(span_bounds))
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return pa.table(
        {
            "row": docs["row"],
            "text": pc.if_else(
                texts.is_valid(), pa.chunked_array(cleaned_chunks), None
            ),
            "n_words": np.diff(bounds),
            "n_removed": np.diff(sizes_to_bounds(ends - starts)[span_bounds]),
            "removed_spans": pa.ListArray.from_arrays(
                span_bounds.astype(np.int32), spans
            ),
        }
    )


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    single_spaces: bool = False,
    min_length: int = 8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove from `text` every sequence of `window` consecutive words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization, using 64-bit hashes of whole windows. All
    occurrences are removed, including the first, within and across documents, so a duplicate row with at least
    `window` words loses all of them. Repeats are detected in the original input only. The remaining text keeps its
    whitespace, unless `single_spaces` is set, in which case its words are joined by one space.

    Returns each row with `n_words`, `n_removed` and `removed_spans` (zero-based, half-open ranges of removed words).
    Null text stays null and has no words, text shorter than the window keeps all its words, and empty input gives
    empty output. `min_length`, the minimum length of the first level, and `block_bytes` only affect performance.
    """
    if window < 1:
        raise ValueError("the window must hold at least one word")
    lengths = level_lengths(window, min_length)
    levels = [
        _WindowLevel(lengths[: i + 1], length == window)
        for i, length in enumerate(lengths)
    ]
    num_shards = count_blocks(docs, block_bytes)
    blocks = nest_row(
        docs,
        "n_words",
        "n_removed",
        "removed_spans",
        block=assign_block(num_shards),
        text=col("text"),
    )
    # Every level groups the same rows, so Spark shuffles the texts once and reuses the exchange.
    blocks = blocks.withColumn("row", col("row").withField("text", lit("")))

    repeated = levels[0].repeated(_all_windows(blocks, levels[0], num_shards))
    for prev_level, level in zip(levels, levels[1:]):
        repeated = level.repeated(
            _doubled_windows(blocks, repeated, prev_level, level, num_shards)
        )

    def deduplicate(rows: pa.Table, repeated_windows: pa.Table) -> pa.Table:
        return _deduplicate_block(rows, repeated_windows, levels[-1], single_spaces)

    result = blocks.groupBy("block").cogroup(repeated.groupBy("block"))
    result = result.applyInArrow(
        deduplicate, build_schema(blocks, "row", _RESULT_SCHEMA)
    )
    result = result.withColumn("row", col("row").withField("text", col("text")))
    return result.select("row.*", "n_words", "n_removed", "removed_spans")
