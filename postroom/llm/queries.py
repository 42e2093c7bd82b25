"""Corpus queries with production settings. Each takes a Spark session and the directory of input tables.

The tables are `documents` (doc_id, text, lang, source, n_chars), `pages` (page_id, url, html), `benchmark`
(item_id, text) and `embeddings` (vec_id, embedding). Models and token files are written to the shared folder.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2

from postroom.llm import maxscore
from postroom.llm.boilerplate import remove_boilerplate
from postroom.llm.decontamination import contamination_report
from postroom.llm.katz import train_katz
from postroom.llm.languages import identify_languages, train_language_model
from postroom.llm.markup import page_text
from postroom.llm.mixing import DataMixture, assign_round_robin_weights
from postroom.llm.near_duplicates import jaccard_join
from postroom.llm.substrings import remove_repeated_passages
from postroom.llm.token_files import read_token_files, write_token_files
from postroom.sources.folders import materialize, new_temp_folder

TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(num_folds: int, fold: int) -> Column:
    """Check whether a document is in `fold`, using the CRC-32 of its id as a string. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def standard_mix(docs: DataFrame) -> DataMixture:
    """Build a mixture 1.5 times the corpus size, with round-robin source weights 5, 2, 1 and at most two epochs."""
    return DataMixture(
        docs, assign_round_robin_weights(docs, [5, 2, 1]), volume=1.5, max_epochs=2
    )


def write_and_read_tokens(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the token stream to the shared folder, then decode it and return per-document metadata."""
    spark = docs.sparkSession
    path = new_temp_folder(spark, "tokens").path
    write_token_files(
        docs,
        path,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER),
        END_ID,
    )
    return read_token_files(spark, path, with_ids=False)


def range_coded_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's offset, length and checksum, read back from the compressed token stream."""
    return write_and_read_tokens(read_table(spark, data_dir, "documents")).drop("file")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word windows and return each document's word counts and a hash of its remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    text_hash = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    return remove_repeated_passages(docs, window=35, single_spaces=True).select(
        "doc_id", "n_words", "n_removed", text_hash
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that `standard_mix` takes from each document."""
    return standard_mix(read_table(spark, data_dir, "documents")).shares()


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains an exact or edited copy of a benchmark item, and which item."""
    return contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _in_fold(4, 2).alias("held_out")
    )
    return identify_languages(
        docs.drop("lang"), train_language_model(docs.filter("NOT held_out"))
    ).drop("text")


def site_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's text and remove lines that appear on more than 10% of its site's pages."""
    texts = read_table(spark, data_dir, "pages").select(
        "page_id", "url", page_text("html").alias("text")
    )
    return remove_boilerplate(materialize(texts, "page-texts"))


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a bigram model trained with 10% of the documents held out."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", _in_fold(10, 0).alias("held_out")
    )
    model = train_katz(docs.filter("NOT held_out"), new_temp_folder(spark, "katz").path)
    train_tokens = lit(model.summary.tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (Jaccard threshold 0.8, 5-word shingles)."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector whose id is divisible by 50, return the top 5 other vectors by quantized inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.select(
        "vec_id", maxscore.quantize("embedding", 256).alias("weights")
    )
    return maxscore.top_k(vectors, vectors.filter(col("vec_id") % 50 == 0), k=5)
