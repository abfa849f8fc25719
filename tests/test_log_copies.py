"""Tests for reconciling downloaded log copies with the versions they replace."""

from tests.builders import at, build_event_log_df, table
from tests.comparison import assert_rows
from zonemeter import commands
from zonemeter.jobs.log_upkeep import replace_logs_with_downloads
from zonemeter.jobs.reconciling import LOST_LINES_TABLE, reconcile
from zonemeter.operators import log_copies
from zonemeter.sources.log_folder import LogFolder, replace_logs

LOGS = {
    "same": "aab",
    "grown": "ab",
    "cut": "aaaaab",
    "changed": "ab",
    "untouched": "a",
}
COPIES = {
    ("same", 1): "baa",
    ("grown", 1): "abb",
    ("grown", 2): "abc",
    ("cut", 1): "b",
    ("changed", 1): "bc",
    ("Same", 1): "a",
}
EXPECTED_VERDICTS = [
    ("same", at(1), 3, 0, 0, "same"),
    ("grown", at(1), 2, 0, 1, "extended"),
    ("grown", at(2), 2, 1, 1, "rewritten"),
    ("cut", at(1), 1, 5, 0, "shortened"),
    ("changed", at(1), 1, 1, 1, "rewritten"),
    ("Same", at(1), 0, 0, 1, "new"),
]
EXPECTED_LOST_LINES = [
    ("grown", at(2), "b"),
    ("changed", at(1), "a"),
    *[("cut", at(1), "a")] * 5,
]


def build_downloads_df(spark, copies):
    rows = [
        (name, at(second), "", "hit", key, None)
        for (name, second), keys in copies.items()
        for key in keys
    ]
    return table(spark, "log_downloads", [(i, *row) for i, row in enumerate(rows)])


def test_lost_lines_are_saved_once_when_downloads_are_applied_between_runs(
    spark, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(log_copies, "_RUN_LINES", 2)
    logs = LogFolder(spark, str(tmp_path / "logs"))
    with logs.commit() as commit:
        replace_logs(
            commit,
            build_event_log_df(
                spark,
                [(name, None, "hit", key, "") for name in LOGS for key in LOGS[name]],
            ),
        )
    build_downloads_df(spark, COPIES).write.parquet(str(tmp_path / "downloads"))
    paths_before = sorted((tmp_path / "logs").rglob("*"))
    assert_rows(
        commands.reconcile(spark, logs.path, str(tmp_path / "downloads"), folder.path),
        EXPECTED_VERDICTS,
    )
    assert_rows(
        folder.read(LOST_LINES_TABLE).select(*log_copies.COPY_KEYS, "cache_key"),
        EXPECTED_LOST_LINES,
    )
    assert sorted((tmp_path / "logs").rglob("*")) == paths_before

    replace_logs_with_downloads(build_downloads_df(spark, COPIES), logs)
    verdicts_df = reconcile(
        logs.lines(), build_downloads_df(spark, COPIES | {("same", 3): "aa"}), folder
    )
    assert_rows(
        verdicts_df, [*EXPECTED_VERDICTS, ("same", at(3), 2, 1, 0, "shortened")]
    )
    assert_rows(
        folder.read(LOST_LINES_TABLE).select(*log_copies.COPY_KEYS, "cache_key"),
        [*EXPECTED_LOST_LINES, ("same", at(3), "b")],
    )


def test_reconcile_returns_no_rows_without_downloads(spark, folder):
    assert_rows(
        reconcile(
            build_event_log_df(spark, [("a", "", "hit", "k", "")]),
            build_downloads_df(spark, {}),
            folder,
        ),
        [],
    )
