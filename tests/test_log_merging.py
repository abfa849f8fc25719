"""A log that is appended to again and again. All lines and messages are made up for the tests."""

import json
from pathlib import Path

import pytest

from tests.builders import make_log_line, build_event_log_df
from tests.comparison import assert_rows
from zonemeter.functions.experiments import LIVE_LOG
from zonemeter.sources import table_folder
from zonemeter.sources.log_folder import SINGLES, append_to_log, move_log
from zonemeter.streaming import metrics
from zonemeter.streaming.sink import Sink


@pytest.fixture(autouse=True)
def tiers_of_two(monkeypatch):
    monkeypatch.setattr(table_folder, "COMPACT_AFTER", 2)


def append(folder, file_name, keys, merge=True):
    lines = [make_log_line(0, "hit", key, file_name=file_name) for key in keys]
    with folder.commit() as commit:
        append_to_log(commit, file_name, build_event_log_df(folder.spark, lines), merge)
    return lines


def test_tiered_compaction_merges_versions_and_preserves_all_lines(folder):
    batches = [["a", "a"], ['b,"c"', None], [], ["two\nlines", "a"], [" ñ😀\t"]]
    expected, version_counts = [], []
    for keys in batches:
        expected += append(folder, "a.csv", keys)
        version_counts.append(folder.catalogue("a.csv").count())
    assert version_counts == [1, 1, 2, 1, 2]
    assert len(folder.superseded(SINGLES)) == 3
    assert_rows(folder.lines(), expected)


def test_compaction_does_not_affect_other_logs_or_archived_lines(folder):
    append(folder, "a.csv", ["archived"])
    with folder.commit() as commit:
        move_log(commit, "a.csv", "old.csv")
    expected = [make_log_line(0, "hit", "archived", file_name="old.csv")]
    for file_name, merge in [
        ("b.csv", False),
        ("b.csv", False),
        ("a.csv", True),
        ("a.csv", True),
    ]:
        expected += append(folder, file_name, ["k"], merge)
    assert_rows(folder.lines(), expected)
    version_counts_df = (
        folder.catalogue().dropna(subset="place").groupBy("file_name").count()
    )
    assert_rows(version_counts_df, [("old.csv", 1), ("b.csv", 2), ("a.csv", 1)])


def test_interrupted_compaction_does_not_lose_or_duplicate_lines(spark, folder):
    expected = append(folder, "a.csv", ["first"])
    with pytest.raises(InterruptedError), folder.commit() as commit:
        append_to_log(
            commit,
            "a.csv",
            build_event_log_df(spark, [make_log_line(0, "hit", "second")]),
            merge=True,
        )
        raise InterruptedError
    assert_rows(folder.lines(), expected)
    expected += append(folder, "a.csv", ["second"])
    assert_rows(folder.lines(), expected)


def test_restarted_collector_compacts_log_and_preserves_timestamps(
    spark, folder, tmp_path
):
    source_dir = Path(tmp_path, "messages")
    source_dir.mkdir()

    def run_collector(key):
        (source_dir / f"{key}.jsonl").write_text(
            json.dumps({"evento": "hit", "datos": {"key": key}})
        )
        metrics.collect(
            spark.readStream.text(str(source_dir)), Sink(folder)
        ).awaitTermination()
        return sorted(folder.lines(LIVE_LOG).select("cache_key", "ts_text").collect())

    rows_before_restart = run_collector("a")
    rows_after_restart = run_collector("b")
    assert [row.cache_key for row in rows_after_restart] == ["a", "b"]
    assert rows_after_restart[:1] == rows_before_restart
    assert folder.catalogue(LIVE_LOG).count() == 1
