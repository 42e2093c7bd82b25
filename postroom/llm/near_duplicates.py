"""Near-duplicate detection using a self-join on the Jaccard similarity of word shingles.

Documents with identical shingles are collapsed into one set. The LSH forest generates candidates, all of which are
verified against their full shingle sets. For verification, sets are grouped into cells by their largest trie node,
and oversized cells are split. Each pair of cells that shares a node is compared once using a matrix product. The
comparison emits only a link count and an edge to the smallest connected set id for each member, so the pairs within a
large cluster of near-duplicates are never materialized as rows.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from postroom.llm.bundles import unpack
from postroom.llm.components import connected_components
from postroom.llm.documents import filter_by_keep_flags, doc_key
from postroom.llm.lsh_forest import LSHForest, shingle_sets
from postroom.llm.words import run_starts
from postroom.operators.prefilter import KeyBloomFilter
from postroom.operators.skew import KeySplit
from postroom.sources.folders import materialize

# Approximate cell capacity in shingles or sets, whichever limit is reached first.
CELL_SHINGLES = 1 << 19
CELL_SETS = 1 << 10

_MATRIX_ENTRIES = 1 << 22


def _assign_cells(nodes: DataFrame, cell_sets: int) -> DataFrame:
    """Assign a `cell` to every set that has at least one candidate match."""
    node_sizes = (
        nodes.groupBy("node").agg(count("*").alias("members")).filter("members > 1")
    )
    largest_node = max_by("node", struct("members", "node")).alias("node")
    load = (
        greatest(F.max("shingles") / CELL_SHINGLES, lit(1 / cell_sets))
        .cast("decimal(24, 12)")
        .alias("load")
    )
    key_split = KeySplit(nodes, ["node"])
    assignments = (
        key_split.join(nodes, node_sizes, salt="set_id")
        .groupBy("set_id")
        .agg(largest_node, load)
    )
    cell_counts = assignments.groupBy("node").agg(
        ceil(F.sum("load")).cast("long").alias("pieces")
    )
    cell = xxhash64("node", pmod(xxhash64("set_id"), col("pieces")))
    return key_split.join(assignments, cell_counts, salt="set_id").select(
        "set_id", cell.alias("cell")
    )


def _candidate_cell_pairs(nodes: DataFrame, cells: DataFrame) -> DataFrame:
    node_cells = nodes.join(cells, "set_id").select("node", "cell").distinct()
    pairs = node_cells.join(node_cells.withColumnRenamed("cell", "other_cell"), "node")
    return pairs.filter("cell < other_cell").select("cell", "other_cell").distinct()


def _cell_contents(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Collect each cell's `sets` with one representative text per set. Text is about half the size of its shingles."""
    texts = KeyBloomFilter(members, ["doc"]).maybe(
        docs.select(doc_key().alias("doc"), "text")
    )
    sets = materialize(
        texts.dropDuplicates(["doc"]).join(members, "doc").drop("doc"), "cell-texts"
    )
    # Downstream joins infer this filter. Applying it here lets all consumers of the cells reuse one shuffle.
    sets = sets.filter(isnotnull("cell"))
    return sets.groupBy("cell").agg(
        collect_list(struct("set_id", "copies", "text")).alias("sets")
    )


def _intersection_sizes(
    shingles: list[np.ndarray], left: slice, right: slice
) -> np.ndarray:
    """Count the shingles that each set in `left` shares with every other set in `right`."""
    hashes = np.concatenate(shingles)
    num_sets = len(shingles)
    order = np.argsort(hashes)
    counts = np.diff(run_starts(hashes[order]), append=len(hashes))
    shared_counts = counts[counts > 1]
    set_indices = np.repeat(np.arange(num_sets), [len(s) for s in shingles])[order][
        np.repeat(counts > 1, counts)
    ]
    shingle_indices = np.repeat(np.arange(len(shared_counts)), shared_counts)
    overlaps = np.zeros((left.stop - left.start, right.stop - right.start), np.int64)
    block_width = max(1, _MATRIX_ENTRIES // num_sets)
    for start in range(0, len(shared_counts), block_width):
        entries = slice(*np.searchsorted(shingle_indices, [start, start + block_width]))
        incidence = np.zeros(
            (num_sets, min(block_width, len(shared_counts) - start)), np.float32
        )
        incidence[set_indices[entries], shingle_indices[entries] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps


def _min_component_ranks(
    adjacency: np.ndarray, ranks: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Return the minimum rank in each set's connected component, using label propagation."""
    labels = ranks.astype(np.int32)
    previous_labels = None
    while not np.array_equal(labels, previous_labels):
        previous_labels = labels.copy()
        labels[left] = np.minimum(
            labels[left], np.where(adjacency, labels[right], len(ranks)).min(axis=1)
        )
        labels[right] = np.minimum(
            labels[right],
            np.where(adjacency, labels[left, None], len(ranks)).min(axis=0),
        )
    return labels


def _compare_cells(
    sets: pa.StructArray, other_sets: pa.StructArray | None, forest: LSHForest
) -> pa.RecordBatch:
    """Compare two cells by exact Jaccard similarity, or a cell with itself if `other_sets` is None."""
    all_sets = sets if other_sets is None else pa.concat_arrays([sets, other_sets])
    left = slice(0, len(sets))
    right = left if other_sets is None else slice(len(sets), len(all_sets))
    ids, copies, texts = all_sets.flatten()
    shingles = shingle_sets(texts, forest.shingle_words)
    copies = copies.to_numpy()
    sizes = np.array([len(s) for s in shingles])
    overlaps = _intersection_sizes(shingles, left, right)
    threshold = Fraction(forest.threshold).limit_denominator(1_000_000)
    adjacency = (
        overlaps * threshold.denominator
        >= (sizes[left, None] + sizes[right] - overlaps) * threshold.numerator
    )
    if other_sets is None:
        np.fill_diagonal(adjacency, False)
    link_counts = np.zeros(len(all_sets), np.int64)
    link_counts[left], link_counts[right] = (
        adjacency @ copies[right],
        copies[left] @ adjacency,
    )
    id_order = np.argsort(unpack(ids, "S16"))
    roots = id_order[_min_component_ranks(adjacency, np.argsort(id_order), left, right)]
    return pa.record_batch(
        {"set_id": ids, "root": ids.take(roots), "links": link_counts}
    ).filter(link_counts > 0)


def _verify_candidates(
    pairs: DataFrame, contents: DataFrame, forest: LSHForest
) -> DataFrame:
    def compare_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell_pairs = zip(batch["sets"], batch["others"])
            yield pa.concat_batches(
                [
                    _compare_cells(left.values, right.values, forest)
                    for left, right in cell_pairs
                ]
            )

    cross_cell = pairs.join(contents, "cell").join(
        contents.toDF("other_cell", "others"), "other_cell"
    )
    comparisons = cross_cell.select("sets", "others").unionByName(
        contents.select("sets"), allowMissingColumns=True
    )
    return comparisons.mapInArrow(
        compare_batches, "set_id binary, root binary, links long"
    )


def _min_doc_key() -> Column:
    """Select the `doc` key with the smallest id in a group, ordering null ids last."""
    return min_by("doc", struct(isnull("doc.doc_id"), "doc"))


def _duplicate_classes(docs: DataFrame, forest: LSHForest, cell_sets: int) -> DataFrame:
    """Return each row's `doc` key, its class representative's key (`first`), `class_size` and `n_links`."""
    sketches = materialize(forest.sketch(docs), "sketches")
    prefix_len = forest.prefix_length(
        dict(sketches.groupBy("probe_prefix").agg(count_distinct("set_id")).collect())
    )
    signatures = sketches.select("set_id", "shingles", "signature").distinct()
    nodes = materialize(forest.shared_nodes(signatures, prefix_len), "nodes")

    sets = sketches.groupBy("set_id").agg(
        count("*").alias("copies"), _min_doc_key().alias("doc")
    )
    members = materialize(_assign_cells(nodes, cell_sets).join(sets, "set_id"), "cells")
    verified = materialize(
        _verify_candidates(
            _candidate_cell_pairs(nodes, members), _cell_contents(docs, members), forest
        ),
        "links",
    )

    components = connected_components(
        verified.selectExpr("set_id AS a", "root AS b")
    ).toDF("set_id", "component")
    link_counts = verified.groupBy("set_id").agg(F.sum("links").alias("links"))
    sets = sets.join(link_counts, "set_id", "left").join(components, "set_id", "left")
    sets = sets.withColumn("component", coalesce("component", "set_id"))
    classes = sets.groupBy("component").agg(
        _min_doc_key().alias("first"), F.sum("copies").alias("class_size")
    )
    n_links = (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links")
    sets = KeySplit(components, ["component"]).join(sets, classes, salt="set_id")
    doc_sets = sketches.select("doc", "set_id")
    return KeySplit(doc_sets, ["set_id"]).join(
        doc_sets, sets.select("set_id", "first", "class_size", n_links), salt="doc"
    )


def jaccard_join(
    docs: DataFrame, forest: LSHForest = LSHForest(), cell_sets: int = CELL_SETS
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `forest.threshold`.

    Returns one row per input row with `doc_id`, `class_id` (the smallest id in its connected component), `class_size`
    and `n_links` (the number of other rows it links to). There are no false positives, links are not capped, and the
    threshold is inclusive. Words are split on ASCII whitespace and compared without normalization. A text shorter than
    one shingle links only to texts with identical words, so null, empty and blank texts form one class.
    Duplicate rows link to each other. Empty input returns an empty result, and other columns are ignored.
    """
    classes = _duplicate_classes(docs, forest, cell_sets)
    return classes.select(
        "doc.doc_id", col("first.doc_id").alias("class_id"), "class_size", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, forest: LSHForest = LSHForest(), cell_sets: int = CELL_SETS
) -> DataFrame:
    """Deduplicate to exactly one unchanged row per `jaccard_join` class, keeping the smallest id (nulls last)."""
    duplicates = _duplicate_classes(docs, forest, cell_sets).filter("class_size > 1")
    keep_flags = duplicates.select(
        "doc", (col("doc") == col("first")).alias("keep")
    ).distinct()
    return filter_by_keep_flags(docs, materialize(keep_flags, "verdicts"))
