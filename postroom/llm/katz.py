"""An n-gram language model with Good-Turing discounts and Katz backoff (Katz, 1987).

    P(word | context) = discounted count / count of the context          if the n-gram was seen
                      = backoff(context) * P(word | shorter context)     otherwise

The backoff weight redistributes exactly the probability mass discounted from a context to the words never seen after
it. For unigrams, that mass goes to a single unknown word. N-grams are not pruned. They are keyed by 64-bit hashes, and
the tables are sharded on those hashes, so frequent words and contexts do not cause skew.

A model is a directory with two tables, each with one row of arrays per `shard` and `order`: `grams` holds the n-gram
counts, and `contexts` holds each context's total and backoff weight. Both are bucketed by shard, so lookups are routed
to the model's partitions and the model itself is never shuffled. `summary` holds the remaining metadata.
"""

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from postroom.llm.bundles import (
    BLOCK_BYTES,
    Arrays,
    assign_block,
    bundle,
    count_blocks,
    sharded_lookup,
    assign_shards,
    packed_lengths,
    unpack,
)
from postroom.llm.documents import nest_row, build_schema
from postroom.llm.words import (
    Texts,
    sizes_to_bounds,
    iter_chunks,
    combine_hashes,
    hash_words,
    run_starts,
)
from postroom.session import settings
from postroom.sources.folders import materialize

# Counts above this threshold are not discounted.
MAX_DISCOUNTED_COUNT = 5

_NO_CONTEXT, _END, _BEGIN = 1, 2, 3

# An n-gram is identified by its `context` (all words but the last) and its `suffix` (all but the first). `shorter` is
# the context of the suffix, which is the backoff context.
_NGRAM_DTYPES = {
    "context": np.uint64,
    "suffix": np.uint64,
    "shorter": np.uint64,
    "count": np.int64,
}

# Per-shard statistics: the counts of counts (how many n-grams were seen 0, 1, 2 ... times) and the total count.
_STATISTICS_SCHEMA = "spectrum array<long>, tokens long"

# Sums over a context's n-grams: counts (`total`), mass removed by discounting (`freed`), and discounted suffix counts
# (`covered`).
_CONTEXT_SUM_DTYPES = {
    "context": np.uint64,
    "shorter": np.uint64,
    "total": np.int64,
    "freed": np.float64,
    "covered": np.float64,
}
_CONTEXT_DTYPES = {"key": np.uint64, "total": np.int64, "backoff": np.float64}

# Rows are megabytes in size, so Parquet row groups must be flushed after only a few rows.
_FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}
_MAX_BUCKETS = 100_000
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _packed_schema(dtypes: dict[str, type]) -> str:
    return ", ".join(["shard long, order long", *[f"{name} binary" for name in dtypes]])


def _write_bucketed(rows: DataFrame, path: str, num_buckets: int) -> None:
    """Write bucketed Parquet via an external table, as bucketing needs the catalog. Dropping it keeps the files."""
    table_name = f"katz_{uuid.uuid4().hex}"
    rows.write.options(path=path, **_FILE_OPTIONS).bucketBy(
        num_buckets, "shard"
    ).saveAsTable(table_name, "parquet")
    rows.sparkSession.sql(f"DROP TABLE {table_name}")


def _read_bucketed(
    spark: SparkSession, path: str, schema: str, num_buckets: int
) -> DataFrame:
    table_name = f"katz_{uuid.uuid4().hex}"
    layout = f"USING parquet OPTIONS (recursiveFileLookup true) CLUSTERED BY (shard) INTO {num_buckets} BUCKETS"
    spark.sql(
        f"CREATE TABLE {table_name} ({schema}) {layout} LOCATION {{path}}", path=path
    )
    df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return df


def _unpack_arrays(rows: pa.Table, dtypes: dict[str, type]) -> Arrays:
    return {name: unpack(rows[name], dtype) for name, dtype in dtypes.items()}


def _pack_row(shard: pa.Scalar, order: pa.Scalar, arrays: Arrays) -> pa.Table:
    return bundle(
        "shard",
        np.full(len(arrays["total"]), shard.as_py()),
        arrays,
        order=order.as_py(),
    )


def _iter_row_values(
    rows: pa.Table, values: np.ndarray
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Pair each row with its slice of `values`, which has one element per packed entry in `rows`."""
    slices = np.split(
        values, sizes_to_bounds(packed_lengths(rows["context"], np.uint64))[1:-1]
    )
    return ((rows[i : i + 1], row_values) for i, row_values in enumerate(slices))


def _sum_by_key(keys: np.ndarray, arrays: Arrays, sum_cols: Sequence[str]) -> Arrays:
    """Group by key and sum `sum_cols`, returning entries in key order. Other arrays must be constant per key."""
    sort_indices = np.argsort(keys)
    starts = run_starts(keys[sort_indices])
    return {
        name: (
            np.add.reduceat(values[sort_indices], starts)
            if name in sum_cols
            else values[sort_indices[starts]]
        )
        for name, values in arrays.items()
    }


def _find_key_indices(asked: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index in `keys` of each lookup key in `asked`, or `len(keys)` if it is missing."""
    return pc.index_in(asked, pa.array(keys)).fill_null(len(keys)).to_numpy()


def _tokenize(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    words, bounds = hash_words(pc.ascii_lower(texts))
    return np.insert(words, bounds[1:], _END), bounds + np.arange(len(bounds))


def _iter_ngrams(
    tokens: np.ndarray, bounds: np.ndarray, order: int
) -> Iterator[Arrays]:
    """Yield the n-grams ending at each token, for n from 1 to `order`. Texts are left-padded with start sentinels."""
    context = backoff_context = np.full(len(tokens), _NO_CONTEXT, np.uint64)
    suffix = tokens
    for context_length in range(order):
        key = combine_hashes(context, suffix)
        yield {
            "key": key,
            "context": context,
            "suffix": suffix,
            "shorter": backoff_context,
        }
        backoff_context = context
        suffix = key
        context = np.roll(key, 1)
        context[bounds[:-1]] = _BEGIN + context_length


def good_turing_discounts(counts_of_counts: Sequence[int]) -> list[float]:
    """Return the discount factor for each count from 0 to `MAX_DISCOUNTED_COUNT + 1`.

    `counts_of_counts[r]` is the number of n-grams seen r times. A count is not discounted if its estimated factor is
    not between 0 and 1, as happens in tiny or heavily duplicated corpora.
    """
    factors = [1.0] * (MAX_DISCOUNTED_COUNT + 2)
    cutoff_mass = (MAX_DISCOUNTED_COUNT + 1) * counts_of_counts[
        MAX_DISCOUNTED_COUNT + 1
    ]
    if counts_of_counts[1] > cutoff_mass:
        correction = cutoff_mass / counts_of_counts[1]
        for count in range(1, MAX_DISCOUNTED_COUNT + 1):
            ratio = (
                (count + 1)
                * counts_of_counts[count + 1]
                / (count * counts_of_counts[count] or 1)
            )
            if correction < ratio < 1:
                factors[count] = (ratio - correction) / (1 - correction)
    return factors


@dataclass(frozen=True)
class ModelSummary:
    """Model metadata: total (`tokens`) and distinct (`vocabulary`) training token counts, and `discounts` per order."""

    shards: int
    buckets: int
    tokens: int
    vocabulary: int
    discounts: list[list[float]]

    def discounted(self, counts: np.ndarray, order: int) -> np.ndarray:
        return counts * np.take(self.discounts[order - 1], counts, mode="clip")


def _shard_ngrams(grams: Arrays, num_shards: int, order: int) -> pa.Table:
    """Pack the n-grams into one row per shard, clustered by context for much better compression."""
    shard_ids = assign_shards(grams["key"], num_shards)
    sort_indices = np.argsort(shard_ids.view(np.uint64) << 32 | grams["context"] >> 32)
    return bundle(
        "shard",
        shard_ids[sort_indices],
        {name: grams[name][sort_indices] for name in _NGRAM_DTYPES},
        order=order,
    )


def _count_ngrams(
    docs: DataFrame, order: int, num_shards: int, block_bytes: int
) -> DataFrame:
    def count_block_ngrams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, size=block_bytes):
            for n, grams in enumerate(
                _iter_ngrams(*_tokenize(chunk["text"]), order), 1
            ):
                grams = _sum_by_key(
                    grams["key"],
                    grams | {"count": np.ones(len(grams["key"]), np.int64)},
                    ["count"],
                )
                yield from _shard_ngrams(grams, num_shards, n).to_batches()

    def merge_shard_counts(rows: pa.Table) -> pa.Table:
        grams = _unpack_arrays(rows, _NGRAM_DTYPES)
        grams["key"] = combine_hashes(grams["context"], grams["suffix"])
        grams = _sum_by_key(grams["key"], grams, ["count"])
        row = _shard_ngrams(grams, num_shards, rows["order"][0].as_py())
        counts_of_counts = np.bincount(
            np.minimum(grams["count"], MAX_DISCOUNTED_COUNT + 2),
            minlength=MAX_DISCOUNTED_COUNT + 3,
        )
        return row.append_column(
            "spectrum", pa.array([counts_of_counts])
        ).append_column("tokens", [[grams["count"].sum()]])

    partial_counts = docs.select("text").mapInArrow(
        count_block_ngrams, _packed_schema(_NGRAM_DTYPES)
    )
    return partial_counts.groupBy("shard", "order").applyInArrow(
        merge_shard_counts, f"{_packed_schema(_NGRAM_DTYPES)}, {_STATISTICS_SCHEMA}"
    )


def _summarize(
    grams: DataFrame, order: int, num_shards: int, num_buckets: int
) -> ModelSummary:
    counts = range(MAX_DISCOUNTED_COUNT + 3)
    totals = grams.groupBy("order").agg(
        F.sum("tokens"), *[F.sum(col("spectrum")[count]) for count in counts]
    )
    collected_stats = {n: stats for n, *stats in totals.collect()}
    stats_by_order = [
        collected_stats.get(n, [0] * (1 + len(counts))) for n in range(1, order + 1)
    ]
    num_tokens, *unigram_counts_of_counts = stats_by_order[0]
    discounts = [
        good_turing_discounts(counts_of_counts)
        for _, *counts_of_counts in stats_by_order
    ]
    return ModelSummary(
        num_shards, num_buckets, num_tokens, sum(unigram_counts_of_counts), discounts
    )


def _lookup_counts(grams: pa.Table, asked: np.ndarray) -> Arrays:
    keys = combine_hashes(
        unpack(grams["context"], np.uint64), unpack(grams["suffix"], np.uint64)
    )
    return {
        "count": np.append(unpack(grams["count"], np.int64), 0)[
            _find_key_indices(asked, keys)
        ]
    }


def _context_sums(grams: DataFrame, summary: ModelSummary) -> DataFrame:
    sum_cols = ["total", "freed", "covered"]

    def compute_partial_sums(row: pa.Table, suffix_counts: np.ndarray) -> pa.Table:
        order = row["order"][0].as_py()
        row_grams = _unpack_arrays(row, _NGRAM_DTYPES)
        arrays = {
            "context": row_grams["context"],
            "shorter": row_grams["shorter"],
            "total": row_grams["count"],
            "freed": row_grams["count"] - summary.discounted(row_grams["count"], order),
            "covered": (
                summary.discounted(suffix_counts, order - 1)
                if order > 1
                else np.zeros(len(suffix_counts))
            ),
        }
        arrays = _sum_by_key(row_grams["context"], arrays, sum_cols)
        return bundle(
            "shard",
            assign_shards(arrays["context"], summary.shards),
            arrays,
            order=order,
        )

    def merge_partial_sums(rows: pa.Table) -> pa.Table:
        arrays = _unpack_arrays(rows, _CONTEXT_SUM_DTYPES)
        sums = _sum_by_key(arrays["context"], arrays, sum_cols)
        # A context with no discounted n-grams would leave no mass for unseen words, so add a pseudocount of one.
        is_undiscounted = sums["freed"] == 0
        sums["total"] += is_undiscounted
        sums["freed"] += is_undiscounted
        return _pack_row(rows["shard"][0], rows["order"][0], sums)

    partial_sums = sharded_lookup(
        grams.select(col("shard").alias("block"), "order", *_NGRAM_DTYPES),
        grams.filter(col("order") < len(summary.discounts)).select(
            "shard", "context", "suffix", "count"
        ),
        summary.shards,
        keys_of=lambda row: unpack(row["suffix"], np.uint64),
        answer=_lookup_counts,
        kinds={"count": np.int64},
        finish=lambda rows, results: pa.concat_tables(
            starmap(compute_partial_sums, _iter_row_values(rows, results["count"]))
        ),
        schema=_packed_schema(_CONTEXT_SUM_DTYPES),
    )
    return partial_sums.groupBy("shard", "order").applyInArrow(
        merge_partial_sums, _packed_schema(_CONTEXT_SUM_DTYPES)
    )


def _backoff_weights(context_sums: DataFrame, num_shards: int) -> DataFrame:
    def lookup_totals(rows: pa.Table, asked: np.ndarray) -> Arrays:
        return {
            "total": unpack(rows["total"], np.int64)[
                _find_key_indices(asked, unpack(rows["context"], np.uint64))
            ]
        }

    def compute_weights(row: pa.Table, backoff_totals: np.ndarray) -> pa.Table:
        sums = _unpack_arrays(row, _CONTEXT_SUM_DTYPES)
        backoff = (sums["freed"] / sums["total"]) / (
            1 - sums["covered"] / backoff_totals
        )
        weights = {"key": sums["context"], "total": sums["total"], "backoff": backoff}
        return _pack_row(row["block"][0], row["order"][0], weights)

    return sharded_lookup(
        context_sums.withColumnRenamed("shard", "block"),
        context_sums.select("shard", "context", "total"),
        num_shards,
        keys_of=lambda row: unpack(row["shorter"], np.uint64),
        answer=lookup_totals,
        kinds={"total": np.int64},
        finish=lambda rows, results: pa.concat_tables(
            starmap(compute_weights, _iter_row_values(rows, results["total"]))
        ),
        schema=_packed_schema(_CONTEXT_DTYPES),
    )


def train_katz(
    docs: DataFrame, path: str, order: int = 2, block_bytes: int = BLOCK_BYTES
) -> "KatzModel":
    """Train a model on all n-grams of up to `order` tokens and save it to `path`, which must be new and absolute.

    Each text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token; a null or empty text has
    only the end token. Duplicate rows are counted each time. Empty input produces a model that treats every token as
    unknown. Columns other than `text` are ignored.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs.sparkSession
    num_shards = count_blocks(docs, block_bytes)
    num_buckets = min(
        num_shards, int(spark.conf.get("spark.sql.shuffle.partitions")), _MAX_BUCKETS
    )
    with settings(spark, _SHUFFLE_CLEANUP_CONF):
        _write_bucketed(
            _count_ngrams(docs, order, num_shards, block_bytes),
            f"{path}/tables/grams",
            num_buckets,
        )
        grams = _read_bucketed(
            spark,
            f"{path}/tables/grams",
            f"{_packed_schema(_NGRAM_DTYPES)}, {_STATISTICS_SCHEMA}",
            num_buckets,
        )
        summary = _summarize(grams, order, num_shards, num_buckets)
        _write_bucketed(
            _backoff_weights(_context_sums(grams, summary), num_shards),
            f"{path}/tables/contexts",
            num_buckets,
        )
    spark.range(1, numPartitions=1).select(lit(json.dumps(asdict(summary)))).write.text(
        f"{path}/summary"
    )
    return KatzModel(spark, path)


def _token_keys(texts: Texts, order: int) -> np.ndarray:
    """Return the n-gram keys for every order and token, followed by the empty-context and start sentinels."""
    sentinels = np.array([_NO_CONTEXT, *range(_BEGIN, _BEGIN + order - 1)], np.uint64)
    return np.concatenate(
        [*[grams["key"] for grams in _iter_ngrams(*_tokenize(texts), order)], sentinels]
    )


def _lookup_entries(rows: pa.Table, asked: np.ndarray) -> Arrays:
    """Look up each key's count as an n-gram, and its total and backoff weight as a context."""
    indices = _find_key_indices(asked, unpack(rows["key"], np.uint64))
    return _lookup_counts(rows, asked) | {
        "total": np.append(unpack(rows["total"], np.int64), 1)[indices],
        "backoff": np.append(unpack(rows["backoff"], np.float64), 1.0)[indices],
    }


def _token_probabilities(
    entries: Arrays, bounds: np.ndarray, summary: ModelSummary, order: int
) -> np.ndarray:
    """Return the probability of each token given the preceding `order - 1` tokens."""
    num_tokens = bounds[-1]
    if order == 0:
        return np.ones(num_tokens)

    def get_context_values(name: str) -> np.ndarray:
        """Return field `name` for each token's context: the (n-1)-gram ending at the previous token, or a sentinel."""
        sentinel_value = entries[name][len(summary.discounts) * num_tokens + order - 1]
        if order == 1:
            return sentinel_value
        values = np.roll(
            entries[name][(order - 2) * num_tokens : (order - 1) * num_tokens], 1
        )
        values[bounds[:-1]] = sentinel_value
        return values

    counts = entries["count"][(order - 1) * num_tokens : order * num_tokens]
    backoff_probs = get_context_values("backoff") * _token_probabilities(
        entries, bounds, summary, order - 1
    )
    return np.where(
        counts > 0,
        summary.discounted(counts, order) / get_context_values("total"),
        backoff_probs,
    )


class KatzModel:
    """A Katz backoff model loaded from a directory written by `train_katz`."""

    def __init__(self, spark: SparkSession, path: str):
        self.summary = ModelSummary(
            **json.loads(spark.read.text(f"{path}/summary").first()[0])
        )
        # Read both tables as one, since a union would lose the bucketing. Rows have nulls in the other table's columns.
        self.tables = _read_bucketed(
            spark,
            f"{path}/tables",
            _packed_schema(_NGRAM_DTYPES | _CONTEXT_DTYPES),
            self.summary.buckets,
        )

    def score(
        self,
        docs: DataFrame,
        pseudocount: float = 0.1,
        passes: int = 3,
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Return each row with `text` dropped and the total log10 probability of its tokens added as `score`.

        Also adds `n_tokens`, `n_known` (tokens seen in training) and `base_score`, a unigram baseline that adds
        `pseudocount` to every count, including the unknown word's. A null or empty text is scored as its end token,
        and duplicate rows are each scored. Blocks are processed in `passes` passes, with shuffle files cleaned up in
        between: more passes use less disk but read the model more often.
        """
        summary = self.summary
        order = len(self.summary.discounts)

        def score_block(rows: pa.Table, entries: Arrays) -> pa.Table:
            bounds = _tokenize(rows["text"])[1]
            counts = entries["count"][: bounds[-1]]
            token_metrics = {
                "n_known": (counts > 0).astype(np.int64),
                "base_score": np.log10(
                    (counts + pseudocount)
                    / (summary.tokens + pseudocount * (summary.vocabulary + 1))
                ),
                "score": np.log10(
                    _token_probabilities(entries, bounds, summary, order)
                ),
            }
            doc_metrics = {
                name: np.add.reduceat(values, bounds[:-1])
                for name, values in token_metrics.items()
            }
            return pa.table(
                {"row": rows["row"], "n_tokens": np.diff(bounds), **doc_metrics}
            )

        replaced_cols = ["text", "n_tokens", "n_known", "base_score", "score"]
        blocks = nest_row(
            docs,
            *replaced_cols,
            block=assign_block(count_blocks(docs, block_bytes)),
            text=col("text"),
        )

        def score_pass(pass_index: int) -> DataFrame:
            return sharded_lookup(
                blocks.filter(col("block") % passes == pass_index),
                self.tables.drop("order", "shorter"),
                summary.shards,
                keys_of=lambda rows: _token_keys(rows["text"], order),
                answer=_lookup_entries,
                kinds={"count": np.int64, "total": np.int64, "backoff": np.float64},
                finish=score_block,
                schema=build_schema(
                    blocks,
                    "row",
                    "n_tokens long, n_known long, base_score double, score double",
                ),
            )

        with settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
            scored = [
                materialize(score_pass(pass_index), "scores")
                for pass_index in range(passes)
            ]
        return reduce(DataFrame.union, scored).select("row.*", *replaced_cols[1:])
