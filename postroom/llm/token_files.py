"""Read and write a corpus as a single compressed stream of token ids, ordered by document id.

The stream is a directory of Parquet files with one row per block. Each block contains whole documents and is
range-coded separately (see `range_coder`), so it can be read independently. A row stores the encoded `ids`, the
`doc_ids` and `lengths` of its documents, its partition (`part`), and the `offset` of its first id in that partition.
"""

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, spark_partition_id

from postroom.llm.range_coder import decode_block, encode_block, ids_checksum
from postroom.llm.sharing import broadcast_with_class
from postroom.llm.tokenizing import TextEncoder
from postroom.llm.words import CHUNK_BYTES, sizes_to_bounds, iter_chunks

IDS_PER_BLOCK = 1 << 21
BLOCK_SCHEMA = "part int, offset long, n_ids long, doc_ids array<long>, lengths array<long>, ids binary"

# Rows are large and already compressed. Small row groups limit how many of them writers and readers buffer.
_FILE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def _iter_token_blocks(
    batches: Iterable[pa.RecordBatch],
    encoder: TextEncoder,
    eos_id: int,
    ids_per_block: int,
) -> Iterator[list]:
    """Tokenize the batches and yield one list of (document ids, lengths, token ids) chunks per block."""
    chunks, num_ids = [], 0
    for docs in iter_chunks(batches, size=min(ids_per_block, CHUNK_BYTES)):
        ids, bounds = encoder.encode(docs["text"])
        chunks.append(
            (docs["doc_id"], np.diff(bounds) + 1, np.insert(ids, bounds[1:], eos_id))
        )
        num_ids += len(ids) + len(docs)
        if num_ids >= ids_per_block:
            yield chunks
            chunks, num_ids = [], 0
    if chunks:
        yield chunks


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | Path,
    eos_id: int,
    ids_per_block: int = IDS_PER_BLOCK,
) -> None:
    """Tokenize each text in full, append `eos_id`, and write the stream to `path`, which must not exist yet.

    Null or empty text produces only the EOS token. Null document ids sort first, documents with the same id are
    ordered by byte length and text, and duplicate rows are kept. Blocks are flushed after about `ids_per_block` ids
    and may be larger, as documents are never split. Empty input produces no blocks. Other columns are ignored.
    """
    encoder = broadcast_with_class(docs.sparkSession, TextEncoder(tokenizer_file))

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab_size = max(encoder.value.vocabulary, eos_id + 1)
        offset = 0
        for block in _iter_token_blocks(batches, encoder.value, eos_id, ids_per_block):
            doc_ids, lengths, ids = zip(*block)
            doc_ids = pa.concat_arrays(doc_ids)
            lengths = np.concatenate(lengths)
            ids = np.concatenate(ids)
            yield pa.record_batch(
                {
                    "offset": [offset],
                    "n_ids": [len(ids)],
                    "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                    "lengths": [lengths],
                    "ids": [encode_block(ids, vocab_size)],
                }
            )
            offset += len(ids)

    # Spark collects a sample of the range partitioning keys on the driver, so the text itself is not used as a key.
    keys = ["doc_id", octet_length("text")]
    partitioned = docs.select(col("doc_id").cast("long"), "text").repartitionByRange(
        *keys
    )
    blocks = partitioned.sortWithinPartitions(*keys, "text").mapInArrow(
        encode_partition, BLOCK_SCHEMA.removeprefix("part int, ")
    )
    blocks.select(spark_partition_id().alias("part"), "*").write.options(
        **_FILE_OPTIONS
    ).parquet(path)


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Decode and validate every block. A corrupt block fails the job.

    Returns one row per document: `doc_id`, `start` (its token offset in the stream), `n_tokens`, `ids_crc32` (see
    `ids_checksum`), `file` and, if `with_ids` is set, `ids`. Offsets, counts, checksums and ids include EOS tokens.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # Collects only one row per task of the job that wrote the stream.
    part_sizes = dict(sorted(blocks.groupBy("part").agg(F.sum("n_ids")).collect()))
    part_starts = dict(
        zip(part_sizes, sizes_to_bounds(np.array(list(part_sizes.values()))).tolist())
    )

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_struct_array()):
            ids, lengths = decode_block(block["ids"].as_py()), block["lengths"].values
            bounds = sizes_to_bounds(lengths.to_numpy())
            if bounds[-1] != len(ids):
                raise ValueError(
                    "the lengths of a block's documents do not add up to its ids"
                )
            columns = {
                "doc_id": block["doc_ids"].values,
                "start": part_starts[block["part"].as_py()]
                + block["offset"].as_py()
                + bounds[:-1],
                "n_tokens": lengths,
                "ids_crc32": [
                    ids_checksum(doc_tokens)
                    for doc_tokens in np.split(ids, bounds[1:-1])
                ],
                "file": pa.repeat(block["file"], len(lengths)),
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(bounds.astype(np.int32), ids)
            yield pa.record_batch(columns)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long, file string"
    file = col("_metadata.file_path").alias("file")
    return blocks.select("*", file).mapInArrow(
        decode_partition, f"{schema}, ids array<int>" if with_ids else schema
    )
