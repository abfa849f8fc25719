"""Tests for publishing plain files to fixed paths. The unusual file names and field values are synthetic."""

import csv
from pathlib import Path

import pytest
from pyspark.sql.functions import col, format_string, greatest, lit, spark_partition_id

from tests.builders import RUN, make_log_line, build_event_log_df, settings, table
from tests.comparison import assert_rows, collect_sorted_rows
from zonemeter import commands
from zonemeter.functions.experiments import LIVE_LOG, SUMMARY_FILE
from zonemeter.jobs import exporting
from zonemeter.operators.experiments import experiment_summary
from zonemeter.sources import whole_files
from zonemeter.sources.log_folder import (
    LOG_HEADER,
    append_to_log,
    move_log,
    replace_logs,
)
from zonemeter.sources.whole_files import cut_to_header, entry_name, write_files


def records(path):
    with open(path, newline="", encoding="utf-8") as csv_file:
        return [tuple(record) for record in csv.reader(csv_file)]


def read_folder_contents(folder):
    return {path.name: path.read_bytes() for path in folder.iterdir()}


def write_logs(log_folder, lines):
    with log_folder.commit() as commit:
        replace_logs(commit, build_event_log_df(log_folder.spark, lines))


def test_republish_overwrites_previous_content(spark, folder, tmp_path, caplog):
    output_dir = tmp_path / "published"
    other_log = "uniform_lfu_25mb.csv"
    write_logs(
        folder,
        [
            make_log_line(2, "miss", "k", "0.5"),
            make_log_line(1, " HIT", "k", "0.25"),
            make_log_line(0, "hit", file_name=other_log),
        ],
    )
    Path(folder.path, LIVE_LOG).write_text(",".join(LOG_HEADER) + "\n")
    Path(folder.path, "notes.csv").write_text("subject\nnot a log\n")
    Path(folder.path, SUMMARY_FILE).write_text("evento,t_res\nhit,1\n")
    first_stats_df = commands.publish(spark, folder.path, str(output_dir))
    unchanged_stats = [(other_log, "log", 1, 1, 0, 28), (LIVE_LOG, "log", 0, 0, 0, 0)]
    assert_rows(
        first_stats_df,
        [
            *unchanged_stats,
            (f"{RUN}.csv", "log", 2, 0, 1, 55),
            (SUMMARY_FILE, "summary", 2, 2, 1, None),
        ],
    )
    assert [record[1] for record in records(output_dir / f"{RUN}.csv")] == [
        "evento",
        " HIT",
        "miss",
    ]
    assert "a file lacks a needed column: notes.csv" in caplog.text

    write_logs(folder, [make_log_line(None, "error", None, None)])
    second_stats = collect_sorted_rows(
        commands.publish(spark, folder.path, str(output_dir))
    )
    assert second_stats == sorted(
        [
            *unchanged_stats,
            (f"{RUN}.csv", "log", 1, 0, 0, 5),
            (SUMMARY_FILE, "summary", 1, 1, 0, None),
        ]
    )
    assert set(read_folder_contents(output_dir)) == {row[0] for row in second_stats}
    assert records(output_dir / f"{RUN}.csv") == [LOG_HEADER, ("", "error", "", "")]
    header, summary_row = records(output_dir / SUMMARY_FILE)
    assert (len(header), header[4], summary_row[:5]) == (
        12,
        "hits",
        ("uniform_lfu_25mb", "uniform", "lfu", "25mb", "1"),
    )
    with pytest.raises(ValueError, match="other than that of the logs"):
        commands.publish(spark, folder.path, folder.path + "/")


@pytest.mark.parametrize("key", [' "ñ", \\', "a\r\nb\rc\n\n"])
def test_special_file_names_and_field_values_round_trip(spark, folder, tmp_path, key):
    names = [
        "../outside.csv",
        "_hidden",
        ".",
        "a:b [1]*.csv",
        "50% ñ+.csv",
        "old.csv.gz",
        "é" * 300,
    ]
    lines = [(name, None, "#hit", key, " 1 ") for name in names for _ in range(2)]
    write_logs(
        folder, [*lines, ("blank", None, None, None, None), ("stray", *LOG_HEADER)]
    )
    stats_df = commands.publish(spark, folder.path, str(tmp_path / "out [1]"))
    expected = [(name, "log", 2, 0, 0, 2 * (len(key.encode()) + 7)) for name in names]
    expected_others = [
        ("blank", "log", 1, 0, 0, 0),
        ("stray", "log", 1, 0, 0, 23),
        (SUMMARY_FILE, "summary", 0, 0, 0, None),
    ]
    assert_rows(stats_df, expected + expected_others)
    for name in names:
        assert (
            records(tmp_path / "out [1]" / entry_name(name))[1:]
            == [("", "#hit", key, " 1 ")] * 2
        )


def test_short_and_long_logs_are_published_in_order_without_checkpointing_lines(
    spark, folder, tmp_path, monkeypatch
):
    names = [f"{RUN}_r{i % 40 if i % 2 else 0}.csv" for i in range(1200)]
    lines = [
        make_log_line(
            n * 7 % 1200, "miss" if n % 3 else "hit", "a,b", f"{1000 + n}", name
        )
        for n, name in enumerate(names)
    ]
    write_logs(folder, lines)
    original_checkpoint = type(spark.range(0)).checkpoint
    checkpoint_row_counts = []

    def checkpoint_spy(df):
        checkpoint_row_counts.append(
            (checkpointed_df := original_checkpoint(df)).count()
        )
        return checkpointed_df

    with monkeypatch.context() as patch:
        patch.setattr(type(spark.range(0)), "checkpoint", checkpoint_spy)
        commands.publish(spark, folder.path, str(tmp_path / "out"))
    assert max(checkpoint_row_counts) < 100
    for name in set(names):
        assert records(tmp_path / "out" / name) == [
            LOG_HEADER,
            *sorted(row[1:] for row in lines if row[0] == name),
        ]
    summary_rows = [
        (*row[:4], *map(float, row[4:]))
        for row in records(tmp_path / "out" / SUMMARY_FILE)[1:]
    ]
    assert_rows(experiment_summary(build_event_log_df(spark, lines)), summary_rows)


def test_incremental_publish_reads_and_writes_only_changed_logs(
    spark, folder, tmp_path, monkeypatch
):
    output_dir = tmp_path / "published"
    other_log = "uniform_lfu_25mb.csv"
    write_logs(
        folder,
        [
            make_log_line(0, "miss"),
            *(make_log_line(i, "hit", file_name=other_log) for i in range(50)),
        ],
    )
    first_publish = exporting.publish_files(folder, str(output_dir))
    initial_part_files = set(folder.lines().inputFiles())
    mtime_before = (output_dir / other_log).stat().st_mtime_ns
    write_logs(folder, [make_log_line(1, "hit"), make_log_line(2, "hit")])
    original_parse = exporting.with_outcome_and_latency
    parsed_dfs = []

    def parse_spy(lines_df):
        parsed_dfs.append(lines_df)
        return original_parse(lines_df)

    monkeypatch.setattr(exporting, "with_outcome_and_latency", parse_spy)
    stats_df = exporting.publish_experiments(
        folder, str(output_dir), first_publish
    ).select("file_name", "n_rows", "hits")
    assert_rows(
        stats_df, [(other_log, 50, 50), (f"{RUN}.csv", 2, 2), (SUMMARY_FILE, 2, 52)]
    )
    assert [lines_df.count() for lines_df in parsed_dfs] == [2]
    assert initial_part_files and not initial_part_files & set(
        parsed_dfs[0].inputFiles()
    )
    assert (output_dir / other_log).stat().st_mtime_ns == mtime_before
    with pytest.raises(ValueError, match="another folder"):
        exporting.publish_files(folder, str(tmp_path / "elsewhere"), first_publish)


def test_incremental_publish_matches_full_publish(spark, folder, tmp_path):
    incremental_dir = tmp_path / "again"
    full_dir = tmp_path / "afresh"
    unchanged_log, replaced_log, appended_log, moved_log, superseded_log = (
        f"zipf_lru_{size}mb.csv" for size in range(5)
    )
    names = (
        unchanged_log,
        replaced_log,
        appended_log,
        moved_log,
        superseded_log,
        SUMMARY_FILE,
        "a/b_c_d.csv",
        None,
    )
    malformed_lines = [
        make_log_line(None, None, None, None, unchanged_log),
        make_log_line(1, "miss", "a\nb", "junk", unchanged_log),
    ]
    write_logs(
        folder,
        [
            *(make_log_line(0, "hit", file_name=name) for name in names * 2),
            *malformed_lines,
        ],
    )
    Path(folder.path, "uniform_lfu_1mb.csv").write_text("evento,t_res\nhit,1\n")
    first_publish = exporting.publish_files(folder, str(incremental_dir))

    write_logs(
        folder,
        [
            make_log_line(2, "error", file_name=replaced_log),
            make_log_line(2, "miss", file_name="uniform_lfu_2mb.csv"),
        ],
    )
    with folder.commit() as commit:
        append_to_log(
            commit, appended_log, build_event_log_df(spark, [make_log_line(3, "miss")])
        )
    with folder.commit() as commit:
        move_log(commit, moved_log, "uniform_lfu_3mb.csv")
    for name in (superseded_log, "uniform_lfu_1mb.csv"):
        Path(folder.path, name).write_text("evento,t_res\nhit,2\n")
    expected = collect_sorted_rows(exporting.publish_experiments(folder, str(full_dir)))
    second_publish = exporting.publish_files(
        folder, str(incremental_dir), first_publish
    )
    assert read_folder_contents(incremental_dir) == read_folder_contents(full_dir)
    assert_rows(
        exporting.publish_experiments(folder, str(incremental_dir), second_publish),
        expected,
    )


def test_incremental_publish_without_changes_preserves_output(folder, tmp_path):
    output_dir = tmp_path / "published"
    write_logs(folder, [make_log_line(0, "hit")])
    first_publish = exporting.publish_files(folder, str(output_dir))
    contents_before = read_folder_contents(output_dir)
    stats_df = exporting.publish_experiments(folder, str(output_dir), first_publish)
    assert_rows(
        stats_df,
        [(f"{RUN}.csv", "log", 1, 1, 0, 28), (SUMMARY_FILE, "summary", 1, 1, 0, None)],
    )
    assert read_folder_contents(output_dir) == contents_before


def test_entry_name_avoids_collisions_and_preserves_ordinary_names():
    names = ["a/b", "a%2Fb", "", "x" * 300, "x" * 301, f"{RUN}.csv", "ñ ü.txt"]
    assert len(set(map(entry_name, names))) == len(names)
    assert list(map(entry_name, names[-2:])) == names[-2:]


def test_large_file_is_written_in_order_by_multiple_tasks(spark, tmp_path, monkeypatch):
    def copy_and_check_part_size(source, stream, _):
        assert stream.write(source.read()) < 30_000

    text_col = format_string("%05d\n", greatest("id", lit(7000)))
    lines_df = spark.range(9000, numPartitions=6).select(
        lit("long").alias("file_name"), text_col.alias("text")
    )
    monkeypatch.setattr(whole_files, "copyfileobj", copy_and_check_part_size)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_files(
            table(spark, "file_name string, header string", [("long", "n\n")]),
            lines_df,
            str(tmp_path),
        )
    assert read_folder_contents(tmp_path) == {
        "long": b"n\n" + b"".join(b"%05d\n" % max(n, 7000) for n in range(9000))
    }


def test_files_are_published_by_multiple_tasks(spark, tmp_path):
    names_df = spark.range(40).select(col("id").cast("string").alias("file_name"))
    headers_df = names_df.withColumn("header", lit("n\n"))
    lines_df = names_df.withColumn("text", lit("1\n"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        published_df = write_files(headers_df, lines_df, str(tmp_path))
    assert published_df.select(spark_partition_id()).distinct().count() == 4
    assert read_folder_contents(tmp_path) == {str(i): b"n\n1\n" for i in range(40)}


def stop_half_way(source, stream, _):
    stream.write(source.read()[:2])
    raise InterruptedError("stopped")


def test_interrupted_write_is_atomic_per_file(spark, tmp_path, monkeypatch):
    def fail_on_file_c(source, stream, _):
        content = source.read()
        stream.write(content[:2])
        if b"c" in content:
            raise InterruptedError("stopped")
        stream.write(content[2:])

    for name in "abcde":
        (tmp_path / name).write_text("old\n")
    headers_df = table(
        spark, "file_name string, header string", [(name, "new\n") for name in "abcde"]
    )
    lines_df = table(
        spark,
        "file_name string, text string",
        [(name, f"of {name}\n") for name in "abcde"],
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(whole_files, "copyfileobj", fail_on_file_c)
        write_files(headers_df, lines_df, str(tmp_path))
    assert (tmp_path / "c").read_text() == "old\n"
    assert all(
        (tmp_path / name).read_text() in ("old\n", f"new\nof {name}\n")
        for name in "abcde"
    )
    write_files(headers_df, lines_df, str(tmp_path))
    assert all((tmp_path / name).read_text() == f"new\nof {name}\n" for name in "abcde")


def test_interrupted_log_reset_preserves_header_and_unarchived_lines(
    tmp_path, monkeypatch
):
    log_path = tmp_path / LIVE_LOG
    archived = b"header\narchived\n"
    unarchived = b"later\n"
    log_path.write_bytes(archived + unarchived)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(whole_files, "copyfileobj", stop_half_way)
        cut_to_header(str(log_path), len(archived))
    assert read_folder_contents(tmp_path) == {LIVE_LOG: archived + unarchived}
    cut_to_header(str(log_path), len(archived))
    assert read_folder_contents(tmp_path) == {LIVE_LOG: b"header\n" + unarchived}
