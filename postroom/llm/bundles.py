"""Group per-word values without creating a Spark row for every word.

A corpus has about as many windows and n-grams as words, so one row for each takes several times the size of the text.
Instead, documents are partitioned into blocks and hashed keys into the same number of shards. All values for a (block,
shard) pair are shuffled in one row, as arrays packed into binary columns. Blocks and shards grow in number with the
corpus, not in size. As their number grows, each row holds fewer values, degrading at worst to one row per value.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import StructType

from postroom.llm.words import sizes_to_bounds, run_starts

BLOCK_BYTES = 6 << 20

# Per-document overhead added to the text size, so that blocks of empty texts are also bounded.
_ROW_BYTES = 16

Arrays = dict[str, np.ndarray]


def count_blocks(docs: DataFrame, block_bytes: int) -> int:
    """Return the number of blocks of size `block_bytes` needed for the texts, with a minimum of one per core."""
    total_bytes = (
        docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + _ROW_BYTES)).first()[0]
        or 0
    )
    return max(
        math.ceil(total_bytes / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )


def assign_block(num_blocks: int) -> Column:
    """Assign a document to a block. Hashing both id and text spreads duplicates of either one across all blocks."""
    return pmod(xxhash64("doc_id", "text"), lit(num_blocks))


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition 64-bit keys into equal-width shards, so that sorted keys are also sorted by shard."""
    return ((keys >> 32) * np.uint64(num_shards) >> 32).view(np.int64)


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack values into a binary column whose row `i` holds `values[bounds[i]:bounds[i + 1]]`."""
    buffers = [
        None,
        pa.py_buffer(np.asarray(bounds, np.int64) * values.itemsize),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def unpack(column: pa.Array | pa.ChunkedArray, dtype: type | str) -> np.ndarray:
    """Unpack a packed binary column into one flat array, skipping null rows."""
    rows = column.drop_null().cast(pa.large_binary())
    rows = rows.combine_chunks() if isinstance(rows, pa.ChunkedArray) else rows
    if not len(rows):
        return np.empty(0, dtype)
    _, offsets, data = rows.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [rows.offset, rows.offset + len(rows)]
    ]
    return np.frombuffer(data[start:end], dtype)


def packed_lengths(column: pa.Array | pa.ChunkedArray, dtype: type | str) -> np.ndarray:
    """Return the number of values in each row of a packed binary column."""
    return (
        pc.binary_length(column).to_numpy().astype(np.int64) // np.dtype(dtype).itemsize
    )


def bundle(
    key_col: str, group_keys: np.ndarray, arrays: Arrays, **constants: int
) -> pa.Table:
    """Build one row per run of equal group keys, with the key in `key_col`, the constants and each array's packed slice."""
    starts = run_starts(group_keys)
    bounds = np.append(starts, len(group_keys))
    constant_cols = {
        column: np.full(len(starts), value, np.int64)
        for column, value in constants.items()
    }
    packed_cols = {column: pack(values, bounds) for column, values in arrays.items()}
    return pa.table({key_col: group_keys[starts], **constant_cols, **packed_cols})


def sharded_lookup(
    blocks_df: DataFrame,
    lookup_df: DataFrame,
    num_shards: int,
    *,
    keys_of: Callable[[pa.Table], np.ndarray],
    answer: Callable[[pa.Table, np.ndarray], Arrays],
    kinds: dict[str, type],
    finish: Callable[[pa.Table, Arrays], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Join the keys in each `block` of `blocks_df` against `lookup_df`, which is partitioned by `shard`.

    `keys_of` extracts the keys from a block's rows. `answer` looks them up in a shard's rows and returns the arrays
    named in `kinds`, with one value per requested key. `finish` builds the result from a block's rows and the values
    for all its keys, in their original order. Keys are deduplicated per block, so hot keys do not cause shard skew.
    """

    def build_requests(block_rows: pa.Table) -> pa.Table:
        keys = np.sort(keys_of(block_rows))
        keys = keys[run_starts(keys)]
        return bundle(
            "shard",
            assign_shards(keys, num_shards),
            {"keys": keys},
            block=block_rows["block"][0].as_py(),
        )

    def lookup_keys(requests: pa.Table, shard_rows: pa.Table) -> pa.Table:
        results = answer(shard_rows, unpack(requests["keys"], np.uint64))
        bounds = sizes_to_bounds(packed_lengths(requests["keys"], np.uint64))
        values = {name: pack(results[name], bounds) for name in kinds}
        return pa.table(
            {"block": requests["block"], "shard": requests["shard"], **values}
        )

    def merge_responses(block_rows: pa.Table, responses: pa.Table) -> pa.Table:
        inverse_indices = np.unique(keys_of(block_rows), return_inverse=True)[1]
        shard_order = pc.sort_indices(responses["shard"])
        return finish(
            block_rows,
            {
                name: unpack(responses[name].take(shard_order), dtype)[inverse_indices]
                for name, dtype in kinds.items()
            },
        )

    requests_df = blocks_df.groupBy("block").applyInArrow(
        build_requests, "shard long, block long, keys binary"
    )
    response_schema = ", ".join(
        ["block long, shard long", *[f"{name} binary" for name in kinds]]
    )
    responses_df = (
        requests_df.groupBy("shard")
        .cogroup(lookup_df.groupBy("shard"))
        .applyInArrow(lookup_keys, response_schema)
    )
    return (
        blocks_df.groupBy("block")
        .cogroup(responses_df.groupBy("block"))
        .applyInArrow(merge_responses, schema)
    )
