"""Kafka source for the mail queue. Requires Spark's Kafka connector (spark-sql-kafka-0-10) on the classpath."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft, try_validate_utf8

SCHEME = "kafka://"

_OFFSET_BITS = 48


def topic_options(uri: str, topic_option: str = "topic") -> dict[str, str]:
    """Parse a kafka://SERVERS/TOPIC URI into connector options."""
    servers, _, topic = uri.removeprefix(SCHEME).partition("/")
    return {"kafka.bootstrap.servers": servers, topic_option: topic}


def to_queue_records(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka rows to queue records, deriving `record_id` from the partition and offset."""
    return kafka_df.select(
        (
            shiftleft(col("partition").cast("bigint"), _OFFSET_BITS) + col("offset")
        ).alias("record_id"),
        col("timestamp").alias("enqueued_at"),
        try_validate_utf8(col("value").cast("string")).alias("record_json"),
    )


def read_message_stream(spark: SparkSession, uri: str, **options: str) -> DataFrame:
    """Stream queue records from a topic, starting at the earliest offset. Expired offsets are skipped."""
    defaults = topic_options(uri, "subscribe") | {
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
    return to_queue_records(spark.readStream.load(format="kafka", **defaults | options))
