"""Search index queries: loading, text embedding, reconciliation with the lake and export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from postroom.models import offline
from postroom.models.inference import Embedder, TextModel, Tokenizer, embed_chunked
from postroom.operators import filters, indexing
from postroom.operators.sentiment import score_sentiment
from postroom.plans import indexing as indexing_jobs
from postroom.schemas import EMAIL_INDEX
from postroom.sources import vector_files
from postroom.sources.folders import new_temp_folder
from postroom.sources.store import Store
from postroom.sources.tables import Source, open_tables
from postroom.streaming.search import run_indexing


def index_new_emails(
    spark: SparkSession,
    source: Source,
    user_id: str | None = None,
    embedder: Embedder = offline.hash_tokens,
) -> DataFrame:
    """Index registered users' new emails from the lake and return the appended rows."""
    return indexing_jobs.index_new_emails(
        Store.scratch(spark, source), user_id, embedder
    ).select(*EMAIL_INDEX)


def bulk_load_index(
    spark: SparkSession, source: Source, embedder: Embedder = offline.hash_tokens
) -> DataFrame:
    """Index all new emails in the lake without truncation and return the appended rows' metadata and embeddings."""
    return indexing_jobs.bulk_load_index(
        Store.scratch(spark, source), embedder
    ).added.select(
        "email_id",
        "sender",
        "receiver",
        F.length("body").alias("body_length"),
        "subject_chunks",
        "body_chunks",
        "subject_embedding",
        "body_embedding",
    )


def index_emails_stream(
    spark: SparkSession, source: Source, embedder: Embedder = offline.hash_tokens
) -> DataFrame:
    """Stream the lake into the index in ingestion order and return the appended rows' metadata and body embeddings."""
    store = Store.scratch(spark, source)
    run_indexing(store.tables.stream("bronze_emails"), store, embedder)
    length = F.length("body").alias("body_length")
    return store.index.appended().select(
        "email_id", "user_id", "indexed_at", "is_important", length, "body_embedding"
    )


def score_new_mail(
    spark: SparkSession,
    source: Source,
    embedder: Embedder = offline.hash_tokens,
    model: TextModel = offline.rate_sentiment,
) -> DataFrame:
    """Index pending emails, backfill the sentiment log and return each indexed email's latest sentiment result."""
    store = Store.scratch(spark, source)
    added = indexing_jobs.index_new_emails(store, embedder=embedder).select(
        "email_id", lit(True).alias("is_new")
    )
    scored = indexing_jobs.complete_sentiment_log(store, model=model).select(
        "email_id", lit(True).alias("asked")
    )
    emails = store.index.read().select("email_id")
    replies = store.sentiment_log.read()
    for lookup in (
        added,
        scored,
        replies.groupBy("email_id").agg(F.max("reply_id").alias("reply_id")),
    ):
        emails = emails.join(lookup, "email_id", "left")
    return score_sentiment(emails.fillna(False), replies).select(
        *emails.columns, "sentiment", "score"
    )


def index_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Count each mailbox's lake emails that are indexed for its owner, indexed elsewhere or still pending."""
    tables = open_tables(spark, source)
    return indexing.index_backlog(
        tables["bronze_emails"], tables["email_index"], tables["app_users"]
    )


def embed_messages(
    spark: SparkSession, source: Source, embedder: Embedder = offline.hash_tokens
) -> DataFrame:
    """Recompute the subject and body embeddings of every indexed email, as required after a model change."""
    vector_columns = {"subject": "subject_vector", "body": "body_vector"}
    embedded = indexing.embed_columns(
        open_tables(spark, source)["email_index"], vector_columns, embedder
    )
    return embedded.select("email_id", *vector_columns.values())


def embed_chunked_bodies(
    spark: SparkSession,
    source: Source,
    embedder: Embedder = offline.hash_tokens,
    tokenizer: Tokenizer = offline.TOKENIZER,
) -> DataFrame:
    """Embed the body of every lake row, using chunking to support any length."""
    bronze = open_tables(spark, source)["bronze_emails"]
    embedded = bronze.select(
        "id", "user_email", embed_chunked("body", embedder, tokenizer).alias("mean")
    )
    return embedded.select("id", "user_email", "mean.*").withColumnRenamed(
        "vector", "body_vector"
    )


def lookup_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the index metadata and vectors for every ID in the sync checkpoints."""
    tables = open_tables(spark, source)
    ids = tables["seen_messages"].withColumnRenamed("message_id", "email_id")
    return filters.lookup_messages(tables["email_index"], ids)


def export_vectors_csv(spark: SparkSession, source: Source) -> DataFrame:
    """Export the index's metadata and vectors to CSV and return the rows read back from the files."""
    path = new_temp_folder(spark, "vectors-csv").path
    vector_files.write_vectors_csv(open_tables(spark, source)["email_index"], path)
    return vector_files.read_vectors_csv(spark, path)
