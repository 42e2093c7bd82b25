"""Batched model inference on executors.

A model is any picklable callable that takes a list of texts and returns one result per text. Clients and weights
should be initialized lazily on the first call. Spark may retry a task, so a model must tolerate duplicate requests.
"""

import time
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

from postroom.functions.matrices import from_matrix
from postroom.functions.text import empty_to_null
from postroom.schemas import VECTOR

TextModel = Callable[[list[str]], Sequence[str | None]]
Embedder = Callable[[list[str]], ArrayLike]

MAX_TEXTS_PER_CALL = 256
MAX_BYTES_PER_CALL = 2 << 20
CHUNK_TOKENS = 2_000

# Retry limit and initial exponential backoff delay for a suspected model outage.
OUTAGE_ATTEMPTS = 4
INITIAL_BACKOFF_SECONDS = 0.1

# Embedding services reject empty strings.
BLANK_TEXT = " "


class Tokenizer(Protocol):
    """Encodes text to tokens and decodes tokens to text, like a tiktoken encoding."""

    def encode(self, text: str) -> Sequence: ...

    def decode(self, tokens: Sequence) -> str: ...


def _split_into_chunks(items: Sequence, size: int) -> list[Sequence]:
    return [items[start : start + size] for start in range(0, len(items), size)]


def _apply_nondeterministic_udf(
    function: Callable[[pa.Array], pa.Array], return_type: str, column: Column | str
) -> Column:
    """Apply a UDF marked nondeterministic so Spark does not duplicate it in filters or at each use of its result."""
    return arrow_udf(function, return_type).asNondeterministic()(column)


def _batch_ranges(texts: pa.Array) -> Iterator[range]:
    """Yield the index range for each model call. An oversized text is sent untruncated in its own batch."""
    start, batch_bytes = 0, 0
    for i, size in enumerate(pc.binary_length(texts).to_pylist()):
        if i > start and (
            i - start == MAX_TEXTS_PER_CALL or batch_bytes + size > MAX_BYTES_PER_CALL
        ):
            yield range(start, i)
            start, batch_bytes = i, 0
        batch_bytes += size
    if len(texts):
        yield range(start, len(texts))


def _call_in_batches(model: Callable[[list[str]], Sequence], texts: pa.Array) -> list:
    """Call the model in batches and return a result or an exception for each text.

    A Python string can take four times its encoded size, so texts stay in Arrow until their batch is sent.

    Failed batches are bisected and retried to isolate the texts that fail individually. If calls keep failing beyond
    that, single texts from elsewhere in the input are tried with exponential backoff. If those also fail, the model
    is considered unavailable and the remaining texts are not sent.
    """
    results, consecutive_failures = {}, 0
    pending = deque(_batch_ranges(texts))
    while pending:
        indices = pending.popleft()
        try:
            replies = list(model(texts[indices.start : indices.stop].to_pylist()))
            if len(replies) != len(indices):
                raise ValueError(
                    f"the model gave {len(replies)} replies to {len(indices)} texts"
                )
            results.update(zip(indices, replies))
            consecutive_failures = 0
        except Exception as error:
            consecutive_failures += 1
            if len(indices) == 1:
                results[indices[0]] = error
            else:
                pending.extendleft(
                    [indices[len(indices) // 2 :], indices[: len(indices) // 2]]
                )
            outage_attempt = consecutive_failures - MAX_TEXTS_PER_CALL.bit_length()
            if outage_attempt == OUTAGE_ATTEMPTS:
                return [results.get(i, error) for i in range(len(texts))]
            if outage_attempt >= 0 and pending:
                time.sleep(INITIAL_BACKOFF_SECONDS * 2**outage_attempt)
                last_batch = pending.pop()
                pending.extendleft(filter(None, [last_batch[:-1], last_batch[-1:]]))
    return [results[i] for i in range(len(texts))]


def _as_reply(result: object) -> dict[str, str]:
    if isinstance(result, Exception):
        return {"error": f"{type(result).__name__}: {result}"}
    return (
        {"text": result}
        if isinstance(result, str) and result.strip()
        else {"error": "the model gave no text"}
    )


def generate(prompt: Column, model: TextModel) -> Column:
    """Return the model's reply as a struct with exactly one of `text` and `error` set. Null prompts are not sent."""

    def generate_replies(prompts: pa.Array) -> pa.Array:
        encoded = prompts.dictionary_encode()
        replies = list(map(_as_reply, _call_in_batches(model, encoded.dictionary)))
        return pa.array(
            replies, pa.struct({"text": pa.string(), "error": pa.string()})
        ).take(encoded.indices)

    return _apply_nondeterministic_udf(
        generate_replies, "text string, error string", prompt
    )


def _embed_all(embedder: Embedder, texts: list[str]) -> np.ndarray:
    """Embed all texts, raising on failure because a placeholder vector would stay in the index permanently."""
    vectors = np.concatenate(
        [
            np.asarray(embedder(batch), np.float64)
            for batch in _split_into_chunks(texts, MAX_TEXTS_PER_CALL)
        ]
    )
    if (
        vectors.ndim != 2
        or len(vectors) != len(texts)
        or not np.isfinite(vectors).all()
    ):
        raise ValueError("the embedder must give one vector of finite values per text")
    return vectors


def embed(text: Column | str, embedder: Embedder) -> Column:
    """Embed the full text. Null and '' are sent as a single space, and texts are deduplicated within each batch."""

    def embed_texts(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        vectors = _embed_all(embedder, encoded.dictionary.to_pylist()).astype(
            np.float32
        )
        return from_matrix(vectors[np.asarray(encoded.indices)])

    return _apply_nondeterministic_udf(
        embed_texts, VECTOR, coalesce(empty_to_null(text), lit(BLANK_TEXT))
    )


def try_embed(text: Column, embedder: Embedder) -> Column:
    """Like `embed`, but return null on failure. Null texts are not sent and stay null."""

    def embed_batch(batch: list[str]) -> np.ndarray:
        return _embed_all(embedder, [value or BLANK_TEXT for value in batch]).astype(
            np.float32
        )

    def embed_texts(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        results = _call_in_batches(embed_batch, encoded.dictionary)
        vectors = [
            None if isinstance(result, Exception) else result for result in results
        ]
        return pa.array(vectors, pa.list_(pa.float32())).take(encoded.indices)

    return _apply_nondeterministic_udf(embed_texts, VECTOR, text)


def embed_chunked(
    text: Column | str,
    embedder: Embedder,
    tokenizer: Tokenizer,
    size: int = CHUNK_TOKENS,
) -> Column:
    """Embed consecutive chunks of `size` tokens and return a (token_count, chunk_count, vector) struct.

    The vector is the unweighted mean of the chunk embeddings, or zeros if there are no chunks. Each text is chunked
    and averaged in the task that reads it, so no shuffle is needed.
    """

    def embed_texts(texts: pa.Array) -> pa.Array:
        chunks = []
        token_counts = np.zeros(len(texts), np.int32)
        for row, full_text in enumerate(texts.to_pylist()):
            tokens = tokenizer.encode(full_text or "")
            token_counts[row] = len(tokens)
            chunks.extend(map(tokenizer.decode, _split_into_chunks(tokens, size)))
        chunk_counts = -(-token_counts // size)
        # If the batch has no tokens, embed a blank text to determine the embedding dimension.
        vectors = _embed_all(embedder, chunks or [BLANK_TEXT])
        means = np.zeros((len(texts), vectors.shape[1]), np.float32)
        counts = chunk_counts[chunk_counts > 0]
        means[chunk_counts > 0] = (
            np.add.reduceat(vectors, counts.cumsum() - counts) / counts[:, None]
        )
        columns = [pa.array(token_counts), pa.array(chunk_counts), from_matrix(means)]
        return pa.StructArray.from_arrays(
            columns, ["token_count", "chunk_count", "vector"]
        )

    return _apply_nondeterministic_udf(
        embed_texts, f"token_count int, chunk_count int, vector {VECTOR}", text
    )
