"""Vectorized word tokenization and hashing for batches of texts."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

Texts = pa.Array | pa.ChunkedArray

# Lookup tables that map word bytes to 1 and delimiters to 0. Non-ASCII bytes are always word bytes.
NON_WHITESPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# Process texts in chunks small enough for temporary arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 19
CHUNK_ROWS = 1 << 12

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on every input bit."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-sensitive hash."""
    return mix64(left * _GOLDEN_GAMMA + right)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping half-open spans. Starts and ends must both be ascending. Adjacent spans are not merged."""
    breaks = np.flatnonzero(starts[1:] >= ends[:-1])
    return np.concatenate([starts[:1], starts[breaks + 1]]), np.concatenate(
        [ends[breaks], ends[-1:]]
    )


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` that is true inside the given sorted, disjoint spans."""
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def chunk_ranges(texts: Texts, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices with about `size` bytes of text each, never splitting a text."""
    offsets = sizes_to_bounds(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        stop = min(
            int(np.searchsorted(offsets, offsets[start] + size)),
            start + CHUNK_ROWS,
            len(texts),
        )
        yield slice(start, stop)
        start = stop


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches into chunks with about `size` bytes in `column`."""
    for batch in batches:
        for rows in chunk_ranges(batch[column], size):
            yield batch[rows]


class WordSequence:
    """The words of a batch of texts, flattened into one sequence. Null texts have no words.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` covers the words from `bounds[t]` up to `bounds[t + 1]`, and the
    bytes from `offsets[t]` up to the single-space separator before `offsets[t + 1]`.
    """

    def __init__(self, texts: Texts, word_byte_table: bytes = NON_WHITESPACE):
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        # Pad the buffer so an 8-byte read from the start of any word stays in bounds.
        joined = b" ".join([*encoded, b" " * 8])
        is_word_byte = np.frombuffer(b"\0" + joined.translate(word_byte_table), bool)
        edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.data = np.frombuffer(joined, np.uint8)
        self.starts = edges[::2].copy()
        self.ends = edges[1::2]
        self.offsets = sizes_to_bounds(
            np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1
        )
        self.bounds = np.searchsorted(self.starts, self.offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = combine_hashes(
            lengths.view(np.uint64), self._load(self.starts, lengths)
        )
        long_words = np.flatnonzero(lengths > 8)
        tail_block_counts = (lengths[long_words] - 1) >> 3
        tail_bounds = sizes_to_bounds(tail_block_counts)
        word_indices = np.repeat(long_words, tail_block_counts)
        byte_offsets = 8 * (
            np.arange(tail_bounds[-1])
            - np.repeat(tail_bounds[:-1], tail_block_counts)
            + 1
        )
        tails = self._load(
            self.starts[word_indices] + byte_offsets,
            lengths[word_indices] - byte_offsets,
        )
        hashes[long_words] = combine_hashes(
            hashes[long_words],
            np.add.reduceat(
                combine_hashes(byte_offsets.view(np.uint64), tails), tail_bounds[:-1]
            ),
        )
        return hashes


def hash_words(
    texts: Texts, word_byte_table: bytes = NON_WHITESPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes for all texts, and the bounds of each text within it."""
    hashes = [np.empty(0, np.uint64)]
    counts = [np.empty(0, np.int64)]
    for rows in chunk_ranges(texts):
        words = WordSequence(texts[rows], word_byte_table)
        hashes.append(words.hashes())
        counts.append(words.counts)
    return np.concatenate(hashes), sizes_to_bounds(np.concatenate(counts))


def remaining_word_counts(bounds: np.ndarray) -> np.ndarray:
    """For each word, return the number of words remaining in its text, including itself."""
    return np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1])


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the `length`-word n-gram starting at each word. Use `remaining_word_counts` to check it fits its text."""
    padded = np.concatenate([hashes, np.zeros(length, np.uint64)])
    windows = hashes.copy()
    for offset in range(1, length):
        windows *= _GOLDEN_GAMMA
        windows += padded[offset : offset + len(hashes)]
    return mix64(windows)


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""

    def count_words(texts: pa.Array) -> pa.Array:
        counts = [WordSequence(texts[rows]).counts for rows in chunk_ranges(texts)]
        return pa.array(np.concatenate([np.empty(0, np.int64), *counts]))

    return arrow_udf(count_words, "long")(text)
