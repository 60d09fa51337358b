"""Running cleaned word counts over text files landing in a folder."""

import os
import time

from tests.conftest import rows_of
from wordflow.functions.text import line_words
from wordflow.operators.wordcount import word_counts
from wordflow.sources.files import read_lines
from wordflow.streaming.intervals import interval_totals, start_interval_counts
from wordflow.streaming.line_counts import running_word_counts
from wordflow.streaming.sources import text_stream
from wordflow.streaming.tables import VersionedTable

# Made-up file contents with the odd cases of landed text: CRLF line ends,
# empty and space-only lines, punctuation, digits and mixed case.
FILES = [
    "Hello, World!\r\nhello  spark\r\n",
    "\n   \nSpark's 2nd run -- HELLO\n",
    "tab\tinside words\n \nworld",
]


def land(folder: str, contents: list[str], first: int = 0) -> None:
    """Write each text as its own file, with file times in list order."""
    os.makedirs(folder, exist_ok=True)
    base = time.time() - 3600
    for i, text in enumerate(contents, start=first):
        path = os.path.join(folder, f"landed-{i:03d}.txt")
        with open(path, "w", newline="") as f:
            f.write(text)
        os.utime(path, (base + i, base + i))


def batch_counts(spark, folder: str, names: list[str]) -> list:
    return rows_of(word_counts(read_lines(spark, [os.path.join(folder, n) for n in names])).collect())


def test_every_snapshot_equals_a_batch_count_of_the_files_so_far(spark, scratch):
    landing = os.path.join(scratch, "landing")
    land(landing, FILES)
    out = os.path.join(scratch, "out")
    final = running_word_counts(text_stream(spark, landing, files_per_trigger=1), out, words=line_words)
    names = sorted(os.listdir(landing))
    assert final.columns == ["word", "cnt"]
    assert rows_of(final.collect()) == batch_counts(spark, landing, names)

    snapshots = VersionedTable(f"{out}/snapshots", "word string, cnt bigint")
    versions = snapshots.versions(spark)
    assert len(versions) == len(FILES)
    for i, v in enumerate(versions):
        assert rows_of(snapshots.read(spark, v).collect()) == batch_counts(spark, landing, names[: i + 1])


def test_restart_counts_only_new_files(spark, scratch):
    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "out")
    land(landing, FILES[:2])
    running_word_counts(text_stream(spark, landing, files_per_trigger=2), out, words=line_words)
    land(landing, FILES[2:], first=2)
    final = running_word_counts(text_stream(spark, landing, files_per_trigger=2), out, words=line_words)
    assert rows_of(final.collect()) == batch_counts(spark, landing, sorted(os.listdir(landing)))
    counts = dict(final.collect())
    # "hello" occurs three times over the files, cleaned of case and punctuation.
    assert counts["hello"] == 3
    assert counts["world"] == 2


def test_byte_bound_takes_at_least_one_file_per_batch(spark, scratch):
    landing = os.path.join(scratch, "landing")
    land(landing, FILES)
    out = os.path.join(scratch, "out")
    # A bound below every file's size gives one file per micro-batch.
    final = running_word_counts(text_stream(spark, landing, bytes_per_trigger=1), out, words=line_words)
    assert rows_of(final.collect()) == batch_counts(spark, landing, sorted(os.listdir(landing)))
    snapshots = VersionedTable(f"{out}/snapshots", "word string, cnt bigint")
    assert len(snapshots.versions(spark)) == len(FILES)


def test_kept_snapshots_are_the_newest_and_the_final_table_is_whole(spark, scratch):
    landing = os.path.join(scratch, "landing")
    land(landing, FILES)
    out = os.path.join(scratch, "out")
    final = running_word_counts(
        text_stream(spark, landing, files_per_trigger=1), out, words=line_words, keep_snapshots=2
    )
    assert rows_of(final.collect()) == batch_counts(spark, landing, sorted(os.listdir(landing)))
    snapshots = VersionedTable(f"{out}/snapshots", "word string, cnt bigint")
    assert snapshots.versions(spark) == [len(FILES) - 2, len(FILES) - 1]


def test_a_retry_always_finds_the_version_before_it(scratch):
    import pytest

    with pytest.raises(ValueError):
        VersionedTable(os.path.join(scratch, "t"), "word string, cnt bigint", keep=1)


def test_interval_counts_run_until_stopped_and_go_on_after_a_restart(spark, scratch):
    landing, out = os.path.join(scratch, "lines"), os.path.join(scratch, "intervals")
    land(landing, ["a b a\r\n", "B,\rb\n"])
    query = start_interval_counts(text_stream(spark, landing, line_sep=None), out, "1 second")
    query.processAllAvailable()
    assert rows_of(interval_totals(spark, out).collect()) == rows_of([("a", 2), ("b", 2), ("B,", 1)])
    land(landing, ["a  c\n\n   \n"], first=2)
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    assert rows_of(interval_totals(spark, out).collect()) == rows_of([("a", 3), ("b", 2), ("B,", 1), ("c", 1), ("", 2)])
    land(landing, ["c"], first=3)
    query = start_interval_counts(text_stream(spark, landing, line_sep=None), out, "1 second")
    query.processAllAvailable()
    query.stop()
    assert dict(interval_totals(spark, out).collect())["c"] == 2
