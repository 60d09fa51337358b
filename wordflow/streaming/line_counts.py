"""Streaming reports over a stream of received lines.

Each function takes a streaming DataFrame of received lines (see
:func:`wordflow.streaming.sources.line_stream`) and a folder ``out_dir`` for
its checkpoint and outputs, runs the stream until everything available has
been processed, and returns the resulting table as a batch DataFrame. Running
the same function again on the same ``out_dir`` resumes from the checkpoint:
committed batches are neither lost nor repeated.

Raw tokens are those of :func:`wordflow.functions.text.raw_tokens` (split at
single spaces, case and punctuation kept, null lines give none). Per-batch
reports follow ``batch_id``, however many files and micro-batches a receive
batch comes in.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from wordflow.functions.text import raw_tokens
from wordflow.functions.time import instant_to_wall, wall_to_instant
from wordflow.session import child_names
from wordflow.sinks.text import LAYOUTS, parse_counts
from wordflow.streaming.runner import run_available
from wordflow.streaming.tables import KeyedTable, VersionedTable, read_epochs, write_epoch

FEED_COLUMNS = ["msg_id", "source", "sent_ts", "received_ts", "batch_id", "value"]
FEED_DDL = (
    "msg_id bigint, source string, sent_ts timestamp_ntz, received_ts timestamp_ntz, "
    "batch_id bigint, value string"
)


def _tokens(stream: DataFrame, *keep: str, words=raw_tokens) -> DataFrame:
    return stream.select(*keep, F.explode(words("value")).alias("word"))


def _checkpoint(out_dir: str) -> str:
    return f"{out_dir}/checkpoint"


def _write_by_batch(df: DataFrame, path: str, fmt: str, epoch_id: int) -> None:
    """Write rows under ``<path>/batch_id=<b>/epoch=<e>``, replacing only a retry's.

    A receive batch that lands as several files can span micro-batches; each
    keeps its own folder under the batch.
    """
    (
        df.withColumn("epoch", F.lit(epoch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("lineSep", "\n")
        .partitionBy("batch_id", "epoch")
        .format(fmt)
        .save(path)
    )


def _read_text_by_batch(spark, path: str, layout: str, schema_ddl: str) -> DataFrame:
    if not any(n.startswith("batch_id=") for n in child_names(spark, path)):
        return spark.createDataFrame([], schema_ddl)
    lines = spark.read.option("lineSep", "\n").text(path)
    word, cnt = parse_counts(F.col("value"), layout)
    return lines.select(F.col("batch_id").cast("bigint"), word, cnt)


# --------------------------------------------------------------------------
# Ingest


def ingest_lines(stream: DataFrame, out_dir: str) -> DataFrame:
    """Append every received line with a value to ``<out_dir>/table``.

    Rows whose line could not be decoded (null value) go to
    ``<out_dir>/quarantine`` with ``msg_id, source, batch_id``. Each micro-batch
    is written as one folder per output, keyed by the batch id.
    """
    table, quarantine = f"{out_dir}/table", f"{out_dir}/quarantine"

    def sink(df: DataFrame, epoch_id: int) -> None:
        df.persist()
        try:
            write_epoch(df.where(F.col("value").isNotNull()), table, epoch_id)
            write_epoch(
                df.where(F.col("value").isNull()).select("msg_id", "source", "batch_id"),
                quarantine,
                epoch_id,
            )
        finally:
            df.unpersist()

    run_available(stream.writeStream.foreachBatch(sink), _checkpoint(out_dir))
    return read_epochs(stream.sparkSession, table, FEED_DDL)


# --------------------------------------------------------------------------
# Per-batch reports (stateless within each micro-batch)


def batch_word_counts(stream: DataFrame, prefix: str, checkpoint: str | None = None) -> DataFrame:
    """Raw-token counts of each receive batch, written as ``cnt : word`` lines.

    Each micro-batch's lines go to ``<prefix>/batch_id=<b>/epoch=<e>``; a retry
    replaces its folder and a batch without rows writes nothing. Counts of a
    receive batch that came in several micro-batches are added up on reading. Progress is
    checkpointed (default ``<prefix>-checkpoint``), so a restart continues with
    the first unwritten batch. Returns ``batch_id, word, cnt`` read back from
    the written folders.
    """

    def sink(df: DataFrame, epoch_id: int) -> None:
        counts = _tokens(df, "batch_id").groupBy("batch_id", "word").agg(F.count(F.lit(1)).alias("cnt"))
        lines = counts.select("batch_id", LAYOUTS["arrow"](F.col("word"), F.col("cnt")).alias("value"))
        _write_by_batch(lines, prefix, "text", epoch_id)

    run_available(stream.writeStream.foreachBatch(sink), checkpoint or f"{prefix}-checkpoint")
    parts = _read_text_by_batch(stream.sparkSession, prefix, "arrow", "batch_id bigint, word string, cnt bigint")
    return parts.groupBy("batch_id", "word").agg(F.sum("cnt").alias("cnt"))


def top_words_per_batch(stream: DataFrame, out_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent raw tokens of every batch: ``batch_id, rank, word, cnt``.

    Ties go to the token first in code point order.
    """
    table = f"{out_dir}/table"

    def sink(df: DataFrame, epoch_id: int) -> None:
        write_epoch(_tokens(df, "batch_id").groupBy("batch_id", "word").agg(F.count(F.lit(1)).alias("cnt")), table, epoch_id)

    run_available(stream.writeStream.foreachBatch(sink), _checkpoint(out_dir))
    # Ranked on reading, for a receive batch can come in several micro-batches.
    parts = read_epochs(stream.sparkSession, table, "batch_id bigint, word string, cnt bigint")
    counts = parts.groupBy("batch_id", "word").agg(F.sum("cnt").alias("cnt"))
    w = Window.partitionBy("batch_id").orderBy(F.desc("cnt"), F.asc("word"))
    top = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return top.select("batch_id", "rank", "word", "cnt")


def source_throughput(stream: DataFrame, out_dir: str) -> DataFrame:
    """Per receive batch and feeder: rows, messages, undecodable lines, raw tokens."""
    table = f"{out_dir}/table"

    def sink(df: DataFrame, epoch_id: int) -> None:
        tokens = F.when(F.col("value").isNotNull(), F.size(raw_tokens("value")))
        per = df.groupBy("batch_id", "source", "msg_id").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
            F.coalesce(F.sum(tokens), F.lit(0)).cast("bigint").alias("tokens"),
        )
        write_epoch(per, table, epoch_id)

    run_available(stream.writeStream.foreachBatch(sink), _checkpoint(out_dir))
    # One row per message and micro-batch is stored, so that a message is counted once per receive batch.
    parts = read_epochs(
        stream.sparkSession,
        table,
        "batch_id bigint, source string, msg_id bigint, rows bigint, null_values bigint, tokens bigint",
    )
    counted = [F.sum(c).alias(c) for c in ("rows", "null_values", "tokens")]
    messages = parts.groupBy("batch_id", "source", "msg_id").agg(*counted)
    return messages.groupBy("batch_id", "source").agg(
        counted[0], F.count("msg_id").alias("messages"), *counted[1:]
    )


# --------------------------------------------------------------------------
# Running counts kept in the state store


def running_word_counts(
    stream: DataFrame,
    out_dir: str,
    partitions: int | None = None,
    words: Callable[[str], Column] = raw_tokens,
    keep_snapshots: int | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Running word totals; the whole table is published after every batch.

    With ``stop_after``, the run is stopped after the micro-batch of that number; the next
    run on the same ``out_dir`` goes on from there.

    ``words`` maps the ``value`` column to the array of words a line counts:
    raw tokens by default, or for example
    :func:`wordflow.functions.text.line_words` for cleaned words of stored text
    lines. The totals live in checkpointed state. After each batch the complete
    table is committed as a new version under ``<out_dir>/snapshots``; readers
    see the latest committed version. Each snapshot holds the whole vocabulary,
    so a long-running stream should set ``keep_snapshots`` to retain only the
    newest ones this run wrote. Returns the final snapshot ``word, cnt``.
    """
    snapshots = VersionedTable(f"{out_dir}/snapshots", "word string, cnt bigint", keep=keep_snapshots)
    totals = _tokens(stream, words=words).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))

    def sink(df: DataFrame, epoch_id: int) -> None:
        snapshots.write(df, epoch_id)

    run_available(
        totals.writeStream.outputMode("complete").foreachBatch(sink),
        _checkpoint(out_dir),
        spark=stream.sparkSession,
        partitions=partitions,
        stop_after=stop_after,
    )
    return snapshots.read(stream.sparkSession)


def running_counts_upsert(stream: DataFrame, out_dir: str, partitions: int | None = None) -> DataFrame:
    """Running raw-token totals merged into a table keyed by word.

    Totals live in checkpointed state; after each batch only the words it
    touched are written, with their new ``cnt`` and ``last_batch_id`` (update
    mode emits new totals, so a retried batch writes the same rows again rather
    than adding twice). Returns the table after the last batch.
    """
    table = KeyedTable(f"{out_dir}/table", "word string, cnt bigint, last_batch_id bigint", ["word"])
    totals = _tokens(stream, "batch_id").groupBy("word").agg(
        F.count(F.lit(1)).alias("cnt"), F.max("batch_id").alias("last_batch_id")
    )
    run_available(
        totals.writeStream.outputMode("update").foreachBatch(table.write_changes),
        _checkpoint(out_dir),
        spark=stream.sparkSession,
        partitions=partitions,
    )
    return table.read(stream.sparkSession)


def source_word_counts(stream: DataFrame, out_dir: str, partitions: int | None = None) -> DataFrame:
    """Running raw-token totals per feeder, kept as a keyed table: ``source, word, cnt``."""
    table = KeyedTable(f"{out_dir}/table", "source string, word string, cnt bigint", ["source", "word"])
    totals = _tokens(stream, "source").groupBy("source", "word").agg(F.count(F.lit(1)).alias("cnt"))
    run_available(
        totals.writeStream.outputMode("update").foreachBatch(table.write_changes),
        _checkpoint(out_dir),
        spark=stream.sparkSession,
        partitions=partitions,
    )
    return table.read(stream.sparkSession)


def new_words_per_batch(stream: DataFrame, out_dir: str, partitions: int | None = None) -> DataFrame:
    """Raw tokens of each batch never seen in an earlier batch: ``batch_id, word, cnt``.

    State keeps, per token, its first and last batch and its total; a token
    whose first and last batch are the current one is new, and its total is
    its count in that batch.
    """
    table = f"{out_dir}/table"
    seen = _tokens(stream, "batch_id").groupBy("word").agg(
        F.min("batch_id").alias("first"), F.max("batch_id").alias("last"), F.count(F.lit(1)).alias("cnt")
    )

    def sink(df: DataFrame, epoch_id: int) -> None:
        new = df.where(F.col("first") == F.col("last")).select(
            F.col("first").alias("batch_id"), "word", "cnt"
        )
        write_epoch(new, table, epoch_id)

    run_available(
        seen.writeStream.outputMode("update").foreachBatch(sink),
        _checkpoint(out_dir),
        spark=stream.sparkSession,
        partitions=partitions,
    )
    # A batch that came in several micro-batches has a growing total per token; the last one counts.
    parts = read_epochs(stream.sparkSession, table, "batch_id bigint, word string, cnt bigint")
    return parts.groupBy("batch_id", "word").agg(F.max("cnt").alias("cnt"))


# --------------------------------------------------------------------------
# Event-time windows


def _event_tokens(stream: DataFrame, delay: str | None, *keep: str) -> DataFrame:
    dated = stream.where(F.col("sent_ts").isNotNull()).select(
        wall_to_instant("sent_ts").alias("event_time"), *keep, "value"
    )
    if delay is not None:
        dated = dated.withWatermark("event_time", delay)
    return dated.select("event_time", *keep, F.explode(raw_tokens("value")).alias("word"))


def _window_rows(df: DataFrame, window_col: str = "window", by: tuple[str, ...] = ()) -> DataFrame:
    return df.select(
        *by,
        instant_to_wall(F.col(f"{window_col}.start")).alias("window_start"),
        instant_to_wall(F.col(f"{window_col}.end")).alias("window_end"),
        "word",
        F.col("cnt").cast("bigint").alias("cnt"),
    )


def windowed_word_counts(
    stream: DataFrame,
    out_dir: str,
    size: str = "5 minutes",
    slide: str | None = None,
    delay: str = "10 minutes",
    partitions: int | None = None,
    by: dict[str, str] | None = None,
) -> DataFrame:
    """Raw-token counts per send-time window, with a watermark for late rows.

    Before each batch the watermark is the latest send time of earlier batches
    minus ``delay``; a row whose window ends at or before it is late and not
    counted there. A window's rows are emitted once the watermark passes its
    end and appended under ``<out_dir>/closed``. Windows still open when the
    input ends stay in the checkpointed state and are read from it, so the
    result covers all windows: ``window_start, window_end, word, cnt``.

    ``by`` names further columns to count by, with their types, such as ``{"source":
    "string"}``. They come first in the result; the watermark is common to all of them.
    """
    spark = stream.sparkSession
    by = by or {}
    closed = f"{out_dir}/closed"
    checkpoint = _checkpoint(out_dir)
    win = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    counts = _event_tokens(stream, delay, *by).groupBy(win.alias("window"), *by, "word").agg(
        F.count(F.lit(1)).alias("cnt")
    )

    def sink(df: DataFrame, epoch_id: int) -> None:
        write_epoch(_window_rows(df, by=tuple(by)), closed, epoch_id)

    run_available(
        counts.writeStream.outputMode("append").foreachBatch(sink),
        checkpoint,
        spark=spark,
        partitions=partitions,
    )
    keys = "".join(f"{name} {kind}, " for name, kind in by.items())
    schema = f"{keys}window_start timestamp_ntz, window_end timestamp_ntz, word string, cnt bigint"
    emitted = read_epochs(spark, closed, schema)
    if not child_names(spark, f"{checkpoint}/state"):
        return emitted
    state = spark.read.format("statestore").load(checkpoint)
    count_field = state.schema["value"].dataType.fieldNames()[0]
    still_open = _window_rows(
        state.select(
            F.col("key.window").alias("window"),
            *[F.col("key").getField(name).alias(name) for name in by],
            F.col("key.word").alias("word"),
            F.col("value").getField(count_field).alias("cnt"),
        ),
        by=tuple(by),
    )
    return emitted.unionByName(still_open)


def _interval_micros(spark, interval: str) -> int:
    """Length of a Spark interval literal such as ``"10 minutes"`` in microseconds."""
    return spark.range(1).select(
        F.unix_micros(F.timestamp_micros(F.lit(0)) + F.expr(f"INTERVAL {interval}"))
    ).first()[0]


def late_rows(
    stream: DataFrame, out_dir: str, size: str = "5 minutes", delay: str = "10 minutes"
) -> DataFrame:
    """Rows that arrive too late for their send-time window, kept in a side table.

    Uses the same rule as :func:`windowed_word_counts`: before each batch the
    watermark is the latest send time of earlier batches minus ``delay``, and a
    row is late when its window ends at or before it. The running latest send
    time (epoch microseconds) is committed per batch next to the side table, so
    a retried batch sees the value from before it. Rows without a send time are
    never late.
    """
    spark = stream.sparkSession
    side = f"{out_dir}/late"
    marks = VersionedTable(f"{out_dir}/latest_sent", "latest bigint")
    delay_us = _interval_micros(spark, delay)
    carried: dict[int, int | None] = {}

    def sink(df: DataFrame, epoch_id: int) -> None:
        if epoch_id - 1 in carried:
            prev_latest = carried[epoch_id - 1]
        else:
            prev = marks.previous(spark, epoch_id).first()
            prev_latest = prev["latest"] if prev else None
        event = wall_to_instant("sent_ts")
        df.persist()
        try:
            if prev_latest is not None:
                window_end = F.unix_micros(F.window(event, size).end)
                late = df.where(F.col("sent_ts").isNotNull() & (window_end <= F.lit(prev_latest - delay_us)))
                write_epoch(late.select(*FEED_COLUMNS), side, epoch_id)
            batch_latest = df.agg(F.max(F.unix_micros(event))).first()[0]
        finally:
            df.unpersist()
        found = [t for t in (prev_latest, batch_latest) if t is not None]
        latest = max(found) if found else None
        marks.write(spark.createDataFrame([(latest,)], "latest bigint"), epoch_id)
        carried.clear()
        carried[epoch_id] = latest

    run_available(stream.writeStream.foreachBatch(sink), _checkpoint(out_dir))
    return read_epochs(spark, side, FEED_DDL)


def window_distinct_approx(
    stream: DataFrame,
    out_dir: str,
    size: str = "1 hour",
    rsd: float = 0.02,
    partitions: int | None = None,
) -> DataFrame:
    """Estimated distinct raw tokens per send-time window; no row is dropped as late.

    Each window keeps a HyperLogLog++ sketch in state (fixed size per window).
    With ``rsd=0.02`` about 95% of estimates are within 4%. Returns the last
    published table ``window_start, window_end, words_estimate``.
    """
    snapshots = VersionedTable(
        f"{out_dir}/snapshots",
        "window_start timestamp_ntz, window_end timestamp_ntz, words_estimate bigint",
    )
    est = _event_tokens(stream, None).groupBy(F.window("event_time", size).alias("window")).agg(
        F.approx_count_distinct("word", rsd).alias("words_estimate")
    )

    def sink(df: DataFrame, epoch_id: int) -> None:
        snapshots.write(
            df.select(
                instant_to_wall(F.col("window.start")).alias("window_start"),
                instant_to_wall(F.col("window.end")).alias("window_end"),
                F.col("words_estimate").cast("bigint"),
            ),
            epoch_id,
        )

    run_available(
        est.writeStream.outputMode("complete").foreachBatch(sink),
        _checkpoint(out_dir),
        spark=stream.sparkSession,
        partitions=partitions,
    )
    return snapshots.read(stream.sparkSession)


def source_sessions(stream: DataFrame, out_dir: str, gap: str = "5 minutes") -> DataFrame:
    """Per feeder, arrivals cut into sessions at silences of ``gap`` or more.

    A session starts at a feeder's first row and at every row that follows the
    feeder's previous row by ``gap`` or more; it ends ``gap`` after its last
    row. Returns ``source, session_start, session_end, rows, messages``
    (distinct message ids). Rows without an arrival time are in no session.

    Each micro-batch only appends one summary per feeder, ``gap``-long time
    bucket and message (first and last arrival, row count). Sessions are cut
    when the result is read, so arrivals may come in any order. Two rows in one
    bucket are less than ``gap`` apart, so sessions can only break between
    buckets: the ordered scan that finds the breaks runs over one row per feeder
    and bucket, whose number is set by the time span and not by the data volume.
    """
    spark = stream.sparkSession
    gap_us = _interval_micros(spark, gap)
    arrivals = f"{out_dir}/arrivals"

    def sink(df: DataFrame, epoch_id: int) -> None:
        at = df.where("received_ts IS NOT NULL").select(
            "source", "msg_id", F.unix_micros(wall_to_instant("received_ts")).alias("t")
        )
        summaries = at.groupBy("source", F.floor(F.col("t") / F.lit(gap_us)).alias("bucket"), "msg_id").agg(
            F.min("t").alias("first"), F.max("t").alias("last"), F.count(F.lit(1)).alias("rows")
        )
        write_epoch(summaries, arrivals, epoch_id)

    run_available(stream.writeStream.foreachBatch(sink), _checkpoint(out_dir))
    seen = read_epochs(
        spark, arrivals, "source string, bucket bigint, msg_id bigint, first bigint, last bigint, rows bigint"
    )
    by_source = Window.partitionBy("source").orderBy("bucket")
    silence = F.col("first") - F.lag("last").over(by_source)
    buckets = (
        seen.groupBy("source", "bucket")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("rows").alias("rows"))
        .withColumn("opens", F.when(silence < F.lit(gap_us), None).otherwise(F.col("first")))
        .withColumn("session_start", F.last("opens", ignorenulls=True).over(by_source))
    )
    spans = buckets.groupBy("source", "session_start").agg(F.max("last").alias("last"), F.sum("rows").alias("rows"))
    own = buckets.select(F.col("source").alias("_source"), F.col("bucket").alias("_bucket"), "session_start")
    messages = (
        seen.where("msg_id IS NOT NULL")
        .join(own, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bucket") == F.col("_bucket")))
        .select("source", "session_start", "msg_id")
        .distinct()
        .groupBy(F.col("source").alias("_source"), F.col("session_start").alias("_start"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("session_start") == F.col("_start"))
    return spans.join(messages, same, "left").select(
        "source",
        instant_to_wall(F.timestamp_micros("session_start")).alias("session_start"),
        instant_to_wall(F.timestamp_micros(F.col("last") + F.lit(gap_us))).alias("session_end"),
        "rows",
        F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
    )
