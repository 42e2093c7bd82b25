"""Encode text as token ids using a tokenizer file from the `tokenizers` library."""

import re
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from postroom.llm.words import WordSequence, sizes_to_bounds

# Each worker's cache has 2 ** 22 word slots and room for twice as many token ids: 100 MB at most.
CACHE_BITS = 22

_PROBE_TEXT = (
    " It's  A\ttest,\r\n\nOf 12 34. ... e.g., Mr. X?! \v\f( Été, café.) 日本 語 DON'T. "
)
_IS_LETTER = np.array([chr(byte).islower() and byte < 128 for byte in range(256)])
_IS_PUNCTUATION = np.array([chr(byte) in ".,;:!?" for byte in range(256)])


def _pretokenize(lowercased: pa.Array) -> WordSequence:
    """Split on whitespace, treating a trailing punctuation mark that follows a letter as a separate word."""
    words = WordSequence(lowercased)
    to_split = np.flatnonzero(
        _IS_PUNCTUATION[words.data[words.ends - 1]]
        & _IS_LETTER[words.data[words.ends - 2]]
    )
    splits = words.ends[to_split] - 1
    words.starts, words.ends = np.insert(words.starts, to_split + 1, splits), np.insert(
        words.ends, to_split, splits
    )
    words.bounds = np.searchsorted(words.starts, words.offsets)
    return words


def _encode_texts(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    encoded = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    return np.fromiter(chain.from_iterable(encoded), np.int32), sizes_to_bounds(
        np.fromiter(map(len, encoded), np.int64)
    )


class _WordCache:
    """A direct-mapped cache of token ids, keyed by 64-bit word hash. A slot collision evicts the previous entry."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.slots = np.zeros(
            1 << CACHE_BITS,
            [("hash", np.uint64), ("start", np.int32), ("count", np.int32)],
        )
        self.ids = np.zeros(2 << CACHE_BITS, np.int32)
        self.used = 0

    def _learn(
        self, words: WordSequence, indices: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        data = words.data.tobytes()
        spans = zip(words.starts[indices].tolist(), words.ends[indices].tolist())
        ids, bounds = _encode_texts(
            self.tokenizer, [data[start:end].decode() for start, end in spans]
        )
        entries = np.rec.fromarrays(
            [hashes, self.used + bounds[:-1], np.diff(bounds)], self.slots.dtype
        )
        if self.used + len(ids) > len(self.ids):
            self.ids = np.append(self.ids, ids)
        self.ids[self.used : self.used + len(ids)] = ids
        self.used += len(ids)
        return entries

    def encode(self, lowercased: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.used > 2 * len(self.slots):
            self.slots[:], self.used = 0, 0
        words = _pretokenize(lowercased)
        hashes = words.hashes()
        slots = (hashes & (len(self.slots) - 1)).view(np.int64)
        entries = self.slots.take(slots)
        misses = np.flatnonzero(entries["hash"] != hashes)
        new_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        self.slots[slots[misses[first_indices]]] = new_entries = self._learn(
            words, misses[first_indices], new_hashes
        )
        entries[misses] = new_entries[inverse]
        bounds = sizes_to_bounds(entries["count"])
        indices = np.arange(bounds[-1]) + np.repeat(
            entries["start"] - bounds[:-1], entries["count"]
        )
        return self.ids.take(indices), bounds[words.bounds]


class TextEncoder:
    """Produces the same ids as `Tokenizer.encode`, without special tokens, padding or truncation.

    The tokenizer file is read on construction and serialized with the encoder. If a probe shows that the tokenizer
    ignores case and whitespace and splits off punctuation, each distinct word is encoded once and cached, which is
    many times faster. Broadcast the encoder to reuse the cache across tasks.
    """

    def __init__(self, tokenizer_file: str | Path):
        self.definition = Path(tokenizer_file).read_text(encoding="utf-8")
        cache = self._new_memory()
        self.vocabulary = max(cache.tokenizer.get_vocab().values()) + 1
        per_word = cache.encode(pc.ascii_lower(pa.array([_PROBE_TEXT])))
        expected = _encode_texts(cache.tokenizer, [_PROBE_TEXT])
        self.word_by_word = np.array_equal(per_word[0], expected[0])
        added_tokens = cache.tokenizer.get_added_tokens_decoder().values()
        self._added = "|".join(
            re.escape(token.content.encode().lower().decode()) for token in added_tokens
        )
        self._memory = None

    def _new_memory(self) -> _WordCache:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return _WordCache(tokenizer)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the bounds of each text in it. Null text produces no ids."""
        self._memory = self._memory or self._new_memory()
        texts = texts.fill_null("")
        lowercased = pc.ascii_lower(texts)
        # Added tokens bypass the cache: they are matched first, are case-sensitive and can span whitespace.
        if self.word_by_word and not (
            self._added
            and pc.any(pc.match_substring_regex(lowercased, self._added)).as_py()
        ):
            return self._memory.encode(lowercased)
        return _encode_texts(self._memory.tokenizer, texts.to_pylist())
