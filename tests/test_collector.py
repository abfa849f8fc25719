"""Tests for the streaming collector on raw JSON lines. The malformed lines are synthetic test data."""

import json
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_rows, collect_sorted_rows
from zonemeter import commands
from zonemeter.jobs.log_upkeep import REJECTED_MESSAGES_TABLE, read_collected_messages
from zonemeter.sources import files


def message(evento, **datos):
    return json.dumps({"evento": evento, "datos": datos})


@pytest.fixture
def collect(spark, folder, tmp_path):
    """Return a function that writes lines to a new source file and runs a new collector until it has caught up."""
    source_dir = tmp_path / "posted"
    source_dir.mkdir()

    def write_and_collect(*lines):
        (source_dir / f"{len(list(source_dir.iterdir()))}.jsonl").write_text(
            "\n".join(lines), encoding="utf-8"
        )
        commands.stream_collect(spark, str(source_dir), folder.path)

    return write_and_collect


def test_every_line_is_logged_or_rejected(collect, folder):
    accepted = {
        message("hit", key='a,"b"\n', t_res=0.25): ("hit", 'a,"b"\n', 0.25, None),
        message(" Miss\t", key=7, t_res=" 5e-1 "): (" Miss\t", None, 0.5, None),
        message("", key="", t_res=" n/a"): (None, None, None, " n/a"),
        '{"evento": "a", "datos": {"t_res": ""}, "evento": "b"}': (
            "b",
            None,
            None,
            None,
        ),
    }
    rejected = {
        message("hit") + " x": "bad_json",
        '{"Evento": "hit"}': "bad_evento",
        ' {"evento": ""}': "bad_datos",
    }
    start_time = datetime.now(UTC)
    collect(*accepted, "", " \t\xa0", *rejected, *accepted, *rejected)
    expected = [(True, True, *fields, None) for fields in accepted.values()]
    expected += [(False, False, None, None, None, None, line) for line in rejected]
    assert_rows(
        read_collected_messages(folder, start_time, datetime.now(UTC)), 2 * expected
    )
    assert_rows(
        folder.read(REJECTED_MESSAGES_TABLE).select("body", "status"),
        2 * list(rejected.items()),
    )
    assert (
        read_collected_messages(folder, datetime.now(UTC), datetime.now(UTC))
        .filter("stamped")
        .isEmpty()
    )


@pytest.mark.parametrize("is_logged_first", [False, True])
def test_restart_logs_exactly_once_and_preserves_timestamps(
    collect, folder, monkeypatch, is_logged_first
):
    def interrupt_commit(*args, commit=files.create_at_once):
        if is_logged_first:
            commit(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "create_at_once", interrupt_commit)
        collect(message("interrupted"))
    restart_time = datetime.now(UTC).replace(tzinfo=None)
    collect(message("later"))
    logged_rows = collect_sorted_rows(folder.lines().select("evento", "ts_text"))
    before_restart = [
        (evento, datetime.fromisoformat(timestamp) < restart_time)
        for evento, timestamp in logged_rows
    ]
    assert before_restart == [("interrupted", True), ("later", False)]
