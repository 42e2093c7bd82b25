"""An LSH forest over MinHash signatures of word shingles (Bawa, Condie and Ganesan, 2005).

Each tree labels a text with a few MinHash values. The sorted labels form the leaves of a trie, and texts under the
same node share a prefix and become candidate pairs. A shorter prefix improves recall but adds false positives, so the
prefix is shortened only until the target recall is met. Recall is measured on the corpus by matching each text with
a probe: a subset of its shingles whose similarity to the full set just meets the threshold.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, lit, substring, unhex

from postroom.llm.bundles import pack, unpack
from postroom.llm.documents import doc_key, build_schema
from postroom.llm.words import (
    Texts,
    sizes_to_bounds,
    iter_chunks,
    hash_words,
    run_starts,
    mix64,
    window_hashes,
)

_DIGIT_BYTES = 2
_SKETCH_SCHEMA = "set_id binary, shingles long, signature binary, probe_prefix long"


def shingle_sets(texts: Texts, shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A text under `shingle_size` words is a single shingle."""
    word_hashes, bounds = hash_words(texts)
    shingle_hashes = window_hashes(word_hashes, shingle_size)
    sets = []
    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        if end - start >= shingle_size:
            shingles = np.sort(shingle_hashes[start : end - shingle_size + 1])
            sets.append(shingles[run_starts(shingles)])
        else:
            sets.append(
                window_hashes(
                    np.append(word_hashes[start:end], np.uint64(0)), shingle_size
                )[:1]
            )
    return sets


@dataclass(frozen=True)
class LSHForest:
    """Finds pairs at Jaccard similarity `threshold` with probability `recall`. Recall is higher for closer pairs."""

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    trees: int = 32
    depth: int = 8

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and self.shingle_words >= 1
            and self.depth >= 1
            and 1 <= self.trees <= 256
        ):
            raise ValueError(
                "a forest needs a threshold above 0 and up to 1, shingles, and 1 to 256 trees"
            )
        if self._chance(1) < self.recall:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.recall} at this threshold"
            )

    def _chance(self, prefix_len: int) -> float:
        return 1 - (1 - self.threshold**prefix_len) ** self.trees

    def _sign(self, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Compute each set's MinHash signature and the longest prefix length it shares with its probe in any tree."""
        # The probe is the start of the hash-ordered set. The remainder overlaps it by one element so it is never empty.
        probe_sizes = [
            math.ceil(round(self.threshold * len(shingles), 9)) or 1
            for shingles in sets
        ]
        parts = [
            part
            for shingles, size in zip(sets, probe_sizes)
            for part in (shingles[:size], shingles[size - 1 :])
        ]
        starts = sizes_to_bounds(np.array([len(part) for part in parts]))[:-1]
        hashes = np.concatenate(parts).astype(np.uint32) | 1
        multipliers = (
            mix64(np.arange(1, self.trees * self.depth + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        min_hashes = np.array(
            [
                np.minimum.reduceat(hashes * multiplier, starts)
                for multiplier in multipliers
            ]
        ).T
        probe_signatures = min_hashes[::2]
        signatures = np.minimum(min_hashes[::2], min_hashes[1::2])
        matches = (probe_signatures == signatures).reshape(
            len(sets), self.trees, self.depth
        )
        return (signatures >> 1).astype(np.uint16), matches.cumprod(axis=2).sum(
            axis=2
        ).max(axis=1)

    def sketch(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc` key, 128-bit shingle set hash (`set_id`), shingle count and MinHash signature."""

        def sketch_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches):
                sets = shingle_sets(chunk["text"], self.shingle_words)
                signatures, probe_prefixes = self._sign(sets)
                yield pa.record_batch(
                    {
                        "doc": chunk["doc"],
                        "set_id": [
                            xxhash.xxh3_128_digest(shingles) for shingles in sets
                        ],
                        "shingles": [len(shingles) for shingles in sets],
                        "signature": pack(
                            signatures.ravel(),
                            np.arange(len(sets) + 1) * signatures.shape[1],
                        ),
                        "probe_prefix": probe_prefixes,
                    }
                )

        keyed = docs.select(doc_key().alias("doc"), "text")
        return keyed.mapInArrow(
            sketch_batches, build_schema(keyed, "doc", _SKETCH_SCHEMA)
        )

    def prefix_length(self, probe_counts: Mapping[int, int]) -> int:
        """Shorten the prefix until both theoretical and measured recall meet the target.

        `probe_counts` maps each matched prefix length to its number of probes.
        """
        length = self.depth
        hits = probe_counts.get(self.depth, 0)
        while length > 1 and (
            hits < self.recall * sum(probe_counts.values())
            or self._chance(length) < self.recall
        ):
            length -= 1
            hits += probe_counts.get(length, 0)
        return length

    def shared_nodes(self, sets: DataFrame, prefix_len: int) -> DataFrame:
        """Return a row for each set and `node` at depth `prefix_len` that it shares with another set.

        The tries are range-partitioned and sorted, so even the largest node can be split across tasks. A set shares
        its node if an adjacent row has the same one, so a single scan drops nearly all singletons. A few remain
        because the first and last rows of each batch are always kept.
        """
        label_bytes = _DIGIT_BYTES * self.depth
        node_bytes = 1 + _DIGIT_BYTES * prefix_len

        def drop_singletons(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                nodes = unpack(batch["label"], np.uint8).reshape(len(batch), -1)[
                    :, :node_bytes
                ]
                same_node = np.concatenate(
                    [[True], (nodes[1:] == nodes[:-1]).all(axis=1), [True]]
                )
                yield batch.filter(same_node[1:] | same_node[:-1])

        tree_signature = substring(
            "signature", col("tree") * label_bytes + 1, label_bytes
        )
        leaves = sets.withColumn("tree", explode(lit(list(range(self.trees)))))
        leaves = leaves.withColumn(
            "label", concat(unhex(F.hex("tree")), tree_signature)
        ).drop("tree", "signature")
        candidates = leaves.orderBy("label", "set_id").mapInArrow(
            drop_singletons, leaves.schema
        )
        return candidates.withColumn("node", substring("label", 1, node_bytes)).drop(
            "label"
        )
