"""Streaming reports on a line feed landed as one Parquet file per receive batch."""

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.conftest import rows_of
from wordflow.streaming import line_counts as L
from wordflow.streaming.sources import line_stream

FEED = pa.schema(
    [
        ("msg_id", pa.int64()),
        ("source", pa.string()),
        ("sent_ts", pa.timestamp("us")),
        ("received_ts", pa.timestamp("us")),
        ("value", pa.string()),
    ]
)
T0 = dt.datetime(2026, 3, 2, 10, 0)


def minutes(m: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=m)


def land(folder: str, batches: dict) -> str:
    """Write each batch as ``batch_id=<b>/part.parquet`` with increasing file times."""
    base = time.time() - 3600
    for b, rows in sorted(batches.items()):
        d = os.path.join(folder, f"batch_id={b}")
        os.makedirs(d, exist_ok=True)
        cols = list(zip(*rows)) if rows else [[] for _ in FEED]
        path = os.path.join(d, "part.parquet")
        pq.write_table(pa.table([pa.array(c, t.type) for c, t in zip(cols, FEED)], schema=FEED), path)
        os.utime(path, (base + b, base + b))
    return folder


def row(msg, value, sent=0.0, received=None, source="feeder-1"):
    sent_ts = minutes(sent) if sent is not None else None
    return (msg, source, sent_ts, minutes(received if received is not None else (sent or 0) + 0.01), value)


# Three made-up batches of received lines.
HELLO = {
    0: [row(1, "hello spark hello")],
    1: [row(2, "Hello  spark ")],
    2: [row(3, "world hello")],
}


@pytest.fixture
def hello_feed(scratch):
    return land(os.path.join(scratch, "landing"), HELLO)


def test_batch_word_counts_write_one_folder_per_batch(spark, hello_feed, scratch):
    prefix = os.path.join(scratch, "counts")
    got = L.batch_word_counts(line_stream(spark, hello_feed), prefix)
    assert rows_of(got.collect()) == rows_of(
        [(0, "hello", 2), (0, "spark", 1), (1, "Hello", 1), (1, "", 1), (1, "spark", 1), (2, "world", 1), (2, "hello", 1)]
    )
    with open(next(p for p in _files(prefix + "/batch_id=1/epoch=1"))) as f:
        assert sorted(f.read().split("\n")[:-1]) == ["1 : ", "1 : Hello", "1 : spark"]


def _files(folder):
    for name in os.listdir(folder):
        if name.startswith("part-"):
            yield os.path.join(folder, name)


def test_running_counts_publish_all_totals(spark, hello_feed, scratch):
    got = L.running_word_counts(line_stream(spark, hello_feed), os.path.join(scratch, "run"))
    assert dict(got.collect()) == {"hello": 3, "spark": 2, "Hello": 1, "": 1, "world": 1}


def test_running_counts_resume_without_recounting(spark, scratch):
    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "run")
    land(landing, {b: HELLO[b] for b in (0, 1)})
    first = L.running_word_counts(line_stream(spark, landing), out)
    assert dict(first.collect()) == {"hello": 2, "spark": 2, "Hello": 1, "": 1}
    land(landing, {2: HELLO[2]})
    again = L.running_word_counts(line_stream(spark, landing), out)
    assert dict(again.collect()) == {"hello": 3, "spark": 2, "Hello": 1, "": 1, "world": 1}
    # A run with nothing new changes nothing.
    assert dict(L.running_word_counts(line_stream(spark, landing), out).collect()) == dict(again.collect())


def test_upsert_keeps_last_batch(spark, hello_feed, scratch):
    got = L.running_counts_upsert(line_stream(spark, hello_feed), os.path.join(scratch, "up"))
    assert rows_of(got.collect()) == rows_of(
        [("hello", 3, 2), ("spark", 2, 1), ("Hello", 1, 1), ("", 1, 1), ("world", 1, 2)]
    )


def test_new_words_and_top_words(spark, hello_feed, scratch):
    new = L.new_words_per_batch(line_stream(spark, hello_feed), os.path.join(scratch, "new"))
    assert rows_of(new.collect()) == rows_of(
        [(0, "hello", 2), (0, "spark", 1), (1, "Hello", 1), (1, "", 1), (2, "world", 1)]
    )
    top = L.top_words_per_batch(line_stream(spark, hello_feed), os.path.join(scratch, "top"), k=1)
    assert rows_of(top.collect()) == rows_of([(0, 1, "hello", 2), (1, 1, "", 1), (2, 1, "hello", 1)])


# Made-up send times around the watermark: before batch 1 it is 10:10, before
# batch 2 it is 10:10 again, so a 10:07 row of batch 2 (window ends 10:10) is late.
WINDOWED = {
    0: [row(1, "a b", sent=0), row(2, "a", sent=20)],
    1: [row(3, "late", sent=4, received=30), row(4, "a", sent=12, received=30)],
    2: [row(5, "edge", sent=7, received=40), row(6, "b", sent=None, received=40)],
}


def test_windowed_counts_drop_late_rows(spark, scratch):
    feed = land(os.path.join(scratch, "landing"), WINDOWED)
    got = L.windowed_word_counts(line_stream(spark, feed), os.path.join(scratch, "w"))
    assert rows_of(got.collect()) == rows_of(
        [(minutes(0), minutes(5), "a", 1), (minutes(0), minutes(5), "b", 1), (minutes(20), minutes(25), "a", 1),
         (minutes(10), minutes(15), "a", 1)]
    )


def test_windows_per_feeder_share_one_watermark(spark, scratch):
    rows = WINDOWED | {3: [row(7, "late", sent=1, received=50, source="feeder-2"), row(8, "a", sent=21, received=50, source="feeder-2")]}
    feed = land(os.path.join(scratch, "landing"), rows)
    got = L.windowed_word_counts(line_stream(spark, feed), os.path.join(scratch, "f"), by={"source": "string"})
    assert got.columns == ["source", "window_start", "window_end", "word", "cnt"]
    assert {(r.source, r.word, r.window_start) for r in got.collect()} == {
        ("feeder-1", "a", minutes(0)), ("feeder-1", "b", minutes(0)), ("feeder-1", "a", minutes(20)),
        ("feeder-1", "a", minutes(10)), ("feeder-2", "a", minutes(20)),
    }


def test_sliding_windows_count_each_row_twice(spark, scratch):
    feed = land(os.path.join(scratch, "landing"), {0: [row(1, "x", sent=7)]})
    got = L.windowed_word_counts(line_stream(spark, feed), os.path.join(scratch, "s"), "10 minutes", "5 minutes")
    assert rows_of(got.collect()) == rows_of([(minutes(0), minutes(10), "x", 1), (minutes(5), minutes(15), "x", 1)])


def test_late_rows_go_to_a_side_table(spark, scratch):
    feed = land(os.path.join(scratch, "landing"), WINDOWED)
    got = L.late_rows(line_stream(spark, feed), os.path.join(scratch, "late"))
    assert sorted(r.msg_id for r in got.collect()) == [3, 5]


def test_sessions_split_at_five_minutes_of_silence(spark, scratch):
    feed = land(
        os.path.join(scratch, "landing"),
        {
            0: [row(1, "a", received=0), row(2, "b", received=4.99), row(2, "b", received=9.99)],
            1: [row(3, "c", received=20), row(3, "c", received=21)],
        },
    )
    got = L.source_sessions(line_stream(spark, feed), os.path.join(scratch, "sess"))
    assert rows_of(got.collect()) == rows_of(
        [("feeder-1", minutes(0), minutes(9.99), 2, 2), ("feeder-1", minutes(9.99), minutes(14.99), 1, 1),
         ("feeder-1", minutes(20), minutes(26), 2, 1)]
    )


def test_sessions_span_batches_and_feeders(spark, scratch):
    """A session goes on in the next batch, whose rows may be older; feeders are cut apart."""
    feed = land(
        os.path.join(scratch, "landing"),
        {
            0: [row(1, "a", received=4), row(2, "b", received=1, source="feeder-2")],
            1: [row(1, "a", received=8), row(3, "c", received=0), row(4, "d", received=6, source="feeder-2")],
        },
    )
    got = L.source_sessions(line_stream(spark, feed), os.path.join(scratch, "sess"))
    assert rows_of(got.collect()) == rows_of(
        [("feeder-1", minutes(0), minutes(13), 3, 2), ("feeder-2", minutes(1), minutes(6), 1, 1),
         ("feeder-2", minutes(6), minutes(11), 1, 1)]
    )


def test_ingest_sets_aside_undecodable_lines(spark, scratch):
    feed = land(os.path.join(scratch, "landing"), {0: [row(1, "x"), row(2, None)], 1: [row(3, "")]})
    out = os.path.join(scratch, "ingest")
    got = L.ingest_lines(line_stream(spark, feed), out)
    assert sorted(r.msg_id for r in got.collect()) == [1, 3]
    assert [r.msg_id for r in spark.read.parquet(out + "/quarantine").collect()] == [2]


def test_throughput_and_source_counts(spark, hello_feed, scratch):
    got = L.source_throughput(line_stream(spark, hello_feed), os.path.join(scratch, "tp"))
    assert rows_of(got.collect()) == rows_of(
        [(0, "feeder-1", 1, 1, 0, 3), (1, "feeder-1", 1, 1, 0, 3), (2, "feeder-1", 1, 1, 0, 2)]
    )
    per = L.source_word_counts(line_stream(spark, hello_feed), os.path.join(scratch, "sw"))
    assert sum(r.cnt for r in per.collect()) == 8


def test_hourly_distinct_estimate(spark, hello_feed, scratch):
    got = L.window_distinct_approx(line_stream(spark, hello_feed), os.path.join(scratch, "h")).collect()
    assert [tuple(r) for r in got] == [(minutes(0), minutes(60), 5)]


def test_keyed_table_reads_newest_row_per_key_across_compactions(spark, scratch):
    from wordflow.streaming.tables import KeyedTable

    table = KeyedTable(os.path.join(scratch, "kt"), "k string, v bigint", ["k"], compact_every=2)
    for epoch, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("c", 1)], [("b", 5)], []]):
        table.write_changes(spark.createDataFrame(rows, "k string, v bigint"), epoch)
    assert sorted(table.read(spark).collect()) == [("a", 2), ("b", 5), ("c", 1)]
    assert sorted(table.read(spark, upto=1).collect()) == [("a", 2), ("b", 1)]
    # A retried batch (only the latest can be retried) replaces its own change set and base.
    table.write_changes(spark.createDataFrame([("b", 7)], "k string, v bigint"), 4)
    assert sorted(table.read(spark).collect()) == [("a", 2), ("b", 7), ("c", 1)]


def test_file_with_an_old_date_is_counted(spark, scratch):
    landing = land(os.path.join(scratch, "landing"), {0: [row(1, "new")]})
    L.batch_word_counts(line_stream(spark, landing), f"{scratch}/counts")
    land(landing, {1: [row(2, "old")], 2: [row(3, "newer")]})
    late = os.path.join(landing, "batch_id=1", "part.parquet")
    os.utime(late, (time.time() - 30 * 86400,) * 2)
    counts = L.batch_word_counts(line_stream(spark, landing), f"{scratch}/counts")
    assert rows_of(counts.collect()) == rows_of([(0, "new", 1), (1, "old", 1), (2, "newer", 1)])


@pytest.mark.parametrize("stop_after", [0, 3])
def test_running_count_goes_on_after_a_stop(spark, scratch, stop_after):
    landing = land(os.path.join(scratch, "landing"), {b: [row(b, f"hello w{b}")] for b in range(8)})
    first = L.running_word_counts(line_stream(spark, landing), f"{scratch}/run", stop_after=stop_after)
    counted = {r.word: r.cnt for r in first.collect()}["hello"]
    assert stop_after + 1 <= counted < 8
    last = L.running_word_counts(line_stream(spark, landing), f"{scratch}/run")
    assert {r.word: r.cnt for r in last.collect()} == {"hello": 8} | {f"w{b}": 1 for b in range(8)}
