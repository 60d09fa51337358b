"""Running streaming queries to completion on a checkpoint."""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wordflow.session import session_conf


# With several stateful operators allowed per query, Spark judges late rows
# against the watermark of the previous batch. The queries here have one
# stateful operator each and judge a batch's rows against the watermark
# computed before that batch, so that mode is switched off while they start.
SINGLE_OPERATOR = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}

# State kept in RocksDB lives off the JVM heap and spills to local disk, so a
# running vocabulary far larger than executor memory still fits; with changelog
# checkpointing each batch uploads only the keys it changed instead of a
# snapshot. Used when the session names no state store of its own.
STATE_STORE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE = {
    STATE_STORE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SHUFFLE_WIDTH = "spark.sql.shuffle.partitions"


def state_partitions(spark: SparkSession, partitions: int | None, single_operator: bool = True):
    """Settings a stateful query fixes at its first start: shuffle width, one operator, state store.

    The state store is RocksDB with changelog checkpointing unless the session
    already names a provider.

    Every micro-batch opens and commits every state partition, however few rows it brings. So
    unless ``partitions`` says otherwise, there are no more of them than cores, whatever shuffle
    width the session has for its batch jobs.
    """
    settings = dict(SINGLE_OPERATOR) if single_operator else {}
    if spark.conf.get(STATE_STORE_PROVIDER, None) is None:
        settings.update(ROCKSDB_STATE)
    if partitions is None:
        partitions = min(int(spark.conf.get(SHUFFLE_WIDTH)), spark.sparkContext.defaultParallelism)
    settings[SHUFFLE_WIDTH] = str(partitions)
    return session_conf(spark, settings)


def run_available(
    writer: DataStreamWriter,
    checkpoint: str,
    timeout_s: float | None = None,
    spark: SparkSession | None = None,
    partitions: int | None = None,
    single_operator: bool = True,
    stop_after: int | None = None,
) -> StreamingQuery:
    """Process everything available now, in micro-batches, then stop.

    With ``stop_after``, the running query is stopped as soon as the micro-batch of that
    number (from 0 since the checkpoint began) is committed. The next one may have begun by
    then; it is given up and done again by the next run.

    Progress and state are kept under ``checkpoint``; running the same writer
    again on it continues with the first batch not yet committed. Given the
    session, the query starts with ``partitions`` state partitions and, unless
    ``single_operator`` is false, judges late rows against the watermark
    computed before each batch. Raises if the
    query fails or, where ``timeout_s`` is given, does not finish within it.
    """
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if spark is not None:
        with state_partitions(spark, partitions, single_operator):
            query = writer.start()
    else:
        query = writer.start()
    try:
        while stop_after is not None and not query.awaitTermination(0.01):
            progress = query.lastProgress
            if progress and progress["batchId"] >= stop_after:
                query.stop()
                return query
        finished = query.awaitTermination(timeout_s)
    except StreamingQueryException as error:
        raise RuntimeError(f"stream on {checkpoint} failed: {error}") from error
    if finished is False:
        query.stop()
        raise TimeoutError(f"stream on {checkpoint} did not finish in {timeout_s}s")
    return query
