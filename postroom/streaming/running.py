"""Helpers for starting and awaiting streaming queries."""

import logging
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from postroom.session import apply_default_conf, settings
from postroom.sources.folders import Folder

log = logging.getLogger(__name__)

STATE_PARTITIONS_KEY = "spark.postroom.statePartitions"

# Unbounded state, such as the set of all IDs seen, must be stored on disk rather than on the executor heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A query copies the session config at startup, so only one query at a time may temporarily override it.
_QUERY_START_LOCK = threading.Lock()

_MONITORED_QUERIES: ContextVar[tuple[StreamingQuery, ...]] = ContextVar(
    "watched", default=()
)


def get_num_state_partitions(spark: SparkSession) -> int:
    """Return the number of state partitions for a new stream, which is fixed once the stream starts.

    State partitions write files in every micro-batch and are never coalesced, so local mode defaults to at most one
    per core. Clusters default to the shuffle partition count, as the core count is unreliable while executors start.
    """
    if configured := spark.conf.get(STATE_PARTITIONS_KEY, None):
        return int(configured)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sc = spark.sparkContext
    return (
        min(num_partitions, sc.defaultParallelism)
        if sc.master.partition("[")[0] == "local"
        else num_partitions
    )


def start(
    writer: DataStreamWriter, checkpoint_dir: Folder, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval `every`, such as '5 seconds'. If None, process available data and stop."""
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option("checkpointLocation", checkpoint_dir.path).start()


def start_stateful_query(
    writer: DataStreamWriter, checkpoint_dir: Folder, every: str | None
) -> StreamingQuery:
    """Start an aggregation or deduplication query with state store settings, then restore the session config."""
    spark = checkpoint_dir.spark
    with _QUERY_START_LOCK, apply_default_conf(spark, _ROCKSDB_STATE_CONF):
        with settings(
            spark,
            {"spark.sql.shuffle.partitions": str(get_num_state_partitions(spark))},
        ):
            return start(writer, checkpoint_dir, every)


def _warn_of_late_rows(query: StreamingQuery, reported: int) -> int:
    """Warn about rows dropped by the watermark after batch ID `reported`, and return the last batch ID logged."""
    for progress in query.recentProgress:
        dropped = sum(
            state.numRowsDroppedByWatermark for state in progress.stateOperators
        )
        if progress.batchId > reported and dropped:
            log.warning(
                "batch %d of %s dropped %d rows or groups as too late",
                progress.batchId,
                query.id,
                dropped,
            )
            reported = progress.batchId
    return reported


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate, logging dropped late rows. If one fails, stop the rest and raise its error."""
    terminated = False
    reported_batch_ids = [-1] * len(queries)
    try:
        while not terminated:
            terminated = all([query.awaitTermination(1) for query in queries])
            reported_batch_ids = list(
                map(_warn_of_late_rows, queries, reported_batch_ids)
            )
            for query in _MONITORED_QUERIES.get():
                if error := query.exception():
                    raise error
    finally:
        for query in queries:
            query.stop()


@contextmanager
def watching(query: StreamingQuery) -> Iterator[None]:
    """Monitor a background query during the `with` block, then await it. If either fails, the other is stopped."""
    token = _MONITORED_QUERIES.set((*_MONITORED_QUERIES.get(), query))
    try:
        yield
        await_queries(query)
    finally:
        _MONITORED_QUERIES.reset(token)
        query.stop()
