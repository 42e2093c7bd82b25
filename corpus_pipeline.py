"""Build a compressed training token stream from raw documents: filter, deduplicate, decontaminate, mix, tokenize.

Each stage takes a Spark session, the previous stage's output, and the input table directory. All stages except the
last preserve their input columns, regardless of name. Every stage processes full texts of any length, treats a null
id as a regular id, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from postroom.llm.decontamination import drop_contaminated
from postroom.llm.languages import drop_rejected, train_language_model
from postroom.llm.near_duplicates import drop_near_duplicates
from postroom.llm.queries import read_table, standard_mix, write_and_read_tokens
from postroom.sources.folders import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop texts with no letters or no matching language.

    Null and empty texts are dropped, as are all rows if no document has a `lang`. Unlabelled documents are classified
    like any other. Ties between languages do not drop a row, and duplicate rows are kept or dropped together.
    """
    return drop_rejected(docs, train_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group.

    Duplicate rows collapse to one, as do all texts without words. The similarity threshold is inclusive.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited copy of an item in the `benchmark` table.

    Null and empty texts are kept, as are all rows if the benchmark is empty. A score equal to the threshold counts
    as contamination. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, downsample or truncate documents to meet each source's target word count, then recompute `n_chars`.

    Null is treated as a separate source, and texts without words are dropped. Duplicate rows count as separate
    documents. Ties are broken by id.
    """
    return (
        standard_mix(docs)
        .documents()
        .withColumn("n_chars", length("text").cast("long"))
    )


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token stream and read back each document's `start`, `n_tokens`, checksum and `file`.

    A null or empty text produces only the end-of-document token. Duplicate rows are all written; rows that share an
    id are ordered by size, then by text.
    """
    return write_and_read_tokens(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
