import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from postroom.llm.bundles import bundle, assign_shards, packed_lengths, unpack
from postroom.llm.words import WordSequence, chunk_ranges, hash_words
from tests.llm.corpora import EDGE_CASE_TEXTS, words_of


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab\0é🙂 \t\n\x1c\xa0", max_size=60), max_size=6))
def test_tokenization_matches_reference_and_hashes_identify_words(texts):
    column = pa.array(["left out", *texts], pa.string())[1:]
    sequence, (hashes, offsets) = WordSequence(column), hash_words(column)
    expected = [word for text in texts for word in words_of(text)]
    assert [
        sequence.data[start:end].tobytes().decode()
        for start, end in zip(sequence.starts, sequence.ends)
    ] == expected
    assert np.diff(offsets).tolist() == [len(words_of(text)) for text in texts]
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_long_word_hash_depends_on_every_byte_and_position():
    words = ["a" * i + "b" + "a" * (99 - i) for i in range(100)]
    assert len(set(hash_words(pa.array(words))[0])) == 100


def test_chunks_cover_all_rows_once():
    texts = pa.array(EDGE_CASE_TEXTS * 3)
    assert [
        text for chunk in chunk_ranges(texts, 20) for text in texts[chunk].to_pylist()
    ] == EDGE_CASE_TEXTS * 3


def test_bundle_packs_all_values_by_shard():
    keys = np.array([0, 5, 2**63, 2**64 - 1], np.uint64)
    packed = bundle("shard", assign_shards(keys, 3), {"keys": keys}, block=7)
    assert packed["shard"].to_pylist() == [0, 1, 2] and packed["block"].to_pylist() == [
        7,
        7,
        7,
    ]
    assert packed_lengths(packed["keys"], np.uint64).tolist() == [2, 1, 1]
    assert unpack(packed["keys"][1:], np.uint64).tolist() == keys[2:].tolist()
