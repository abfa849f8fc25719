"""Integration tests for jobs on the local filesystem, mostly via the CLI. Malformed input files are synthetic."""

import csv
import gzip
import json
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.builders import (
    RUN,
    at,
    build_buildings_df,
    make_log_line,
    get_physical_plan,
    make_request,
    table,
)
from tests.comparison import assert_rows, collect_sorted_rows
from zonemeter import cli
from zonemeter.functions.experiments import LIVE_LOG
from zonemeter.jobs import log_upkeep, reporting, zone_statistics, zone_store
from zonemeter.queries import discover_queries
from zonemeter.sources import files
from zonemeter.sources.log_folder import LogFolder
from zonemeter.sources.table_folder import TableFolder

LOG_HEADER = "timestamp,evento,key,t_res\n"


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(command, **options):
        cli.main(
            [
                command,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ]
        )

    return run_command


@pytest.fixture
def delivery(tmp_path):
    """One building in both Z1 and Z4, one in Z3 with low confidence, one in no zone, and a file missing columns."""
    contents = {
        "a.csv.gz": "latitude,longitude,area_in_meters,confidence\n-33.44,-70.635,10,0.9\n-33.5,-70.75,5,0.1\n0,0,1,1",
        "b.csv.gz": "latitude,longitude\n-33.44,-70.635",
    }
    (tmp_path / "delivery").mkdir()
    for name, content in contents.items():
        (tmp_path / "delivery" / name).write_bytes(gzip.compress(content.encode()))
    return tmp_path / "delivery"


@pytest.fixture
def logs(folder):
    contents = {
        f"{RUN}.csv": "timestamp, evento ,key,t_res\n,hit,k,0.001\n,miss,k,0.003\n",
        "uniform_lfu_25mb.csv": "evento,t_res\nmiss,n/a\n",
        "zipf_lfu_10mb.csv": "time,result\n1,hit\n",
        "notes.txt": "",
        LIVE_LOG: LOG_HEADER + ",hit,k,1\n,error,k,5\n",
    }
    Path(folder.path).mkdir()
    for name, content in contents.items():
        Path(folder.path, name).write_text(content)
    return folder


def read_csv_output(folder, table_name):
    parts = Path(folder.versions(table_name)[-1].path.removeprefix("file:")).rglob(
        "*.csv"
    )
    return [
        row
        for part in parts
        if part.is_file()
        for row in csv.DictReader(part.read_text().splitlines())
    ]


def test_load_zones_is_idempotent_and_zone_reads_prune_partitions(
    run, delivery, folder, caplog
):
    for _ in range(2):
        run("load-zones", delivery=delivery, output=folder.path)
    assert "b.csv.gz" in caplog.text
    zone_counts_df = zone_store.summarize_zones(folder).select("zone_id", "n_buildings")
    assert_rows(zone_counts_df, [("Z1", 1), ("Z2", 0), ("Z3", 1), ("Z4", 1), ("Z5", 0)])
    zone_df = zone_store.read_zone_buildings(folder, "Z3")
    assert_rows(zone_df, [("a.csv.gz", -33.5, -70.75, 5.0, 0.1, "Z3")])
    assert "PartitionFilters: [isnotnull(shard" in get_physical_plan(zone_df)
    thresholds_df = table(
        folder.spark,
        "name string, zone_id string, threshold double",
        [("all", "Z3", 0.0), ("none", "Z3", 0.2)],
    )
    assert_rows(
        zone_store.scores(folder).with_totals(thresholds_df).select("name", "n"),
        [("all", 1), ("none", 0)],
    )


def test_ask_answers_single_requests_from_zone_store(run, delivery, folder, capsys):
    run("load-zones", delivery=delivery, output=folder.path)
    capsys.readouterr()
    run(
        "ask",
        store=folder.path,
        query_type="q4",
        zone="Z4",
        zone_b="Z1",
        confidence_min=0.5,
    )
    run("ask", store=folder.path, query_type="q5", zone="Z9", bins=3)
    comparison, error_response = map(json.loads, capsys.readouterr().out.splitlines())
    assert (comparison["zone_a"], comparison["winner"]) == (
        {"id": "Z4", "densidad": 0.08},
        "Z1",
    )
    assert error_response == {"error": "Zona no válida"}


def test_standard_queries_run_on_imported_files(spark, run, delivery, logs, tmp_path):
    data_path = str(tmp_path / "data")
    run("import-buildings", delivery=delivery, data=data_path)
    run("import-logs", logs=logs.path, data=data_path)
    queries = discover_queries()
    assert_rows(
        queries["assign_zones"](spark, data_path).drop("building_id"),
        [("Z1", 2), ("Z3", 1), ("Z4", 2)],
    )
    assert (
        queries["clean_event_log"](spark, data_path)
        .select("line_id")
        .distinct()
        .count()
        == 5
    )
    with pytest.raises(AnalysisException, match="already exists"):
        run("import-logs", logs=logs.path, data=data_path)


def test_merge_delivery_counts_reprocessed_file_once(
    spark, run, delivery, folder, tmp_path
):
    build_buildings_df(spark, [(-33.43, -70.61, 2.0, 0.7)]).write.parquet(
        str(tmp_path / "old")
    )
    run(
        "merge-delivery",
        delivery=delivery,
        buildings=tmp_path / "old",
        output=folder.path,
    )
    (delivery / "c.csv").write_text(
        "confidence,latitude,longitude,area_in_meters\n1,-33.43,-70.61,100"
    )
    run(
        "merge-delivery",
        delivery=delivery,
        buildings=tmp_path / "old",
        output=folder.path,
    )
    stats_df = zone_statistics.current(folder).filter("n_after > 0").drop("density")
    assert_rows(stats_df, [("Z1", 1, 2, 3, 112.0), ("Z4", 0, 1, 1, 10.0)])


def test_report_skips_invalid_files_and_its_own_output(run, logs, caplog):
    for _ in range(2):
        run("report", logs=logs.path)
    assert {
        row["experiment"]: row["hit_rate"] for row in read_csv_output(logs, "summary")
    } == {
        RUN: "0.5",
        "uniform_lfu_25mb": "0.0",
    }
    assert_rows(
        logs.read("skipped_files"),
        [
            (LIVE_LOG, "live_log"),
            ("notes.txt", "not_csv"),
            ("zipf_lfu_10mb.csv", "no_data"),
        ],
    )
    assert [logs.read(name).count() for name in reporting.SUMMARY_REPORTS] == [
        2,
        10,
        20,
        4,
        1,
        1,
    ]
    assert "zipf_lfu_10mb.csv" in caplog.text


@pytest.mark.parametrize(
    ("options", "boxes", "without_samples"),
    [({}, 2, "uniform_lfu_25mb"), ({"experiment": "no_such_run"}, 0, "no_such_run")],
)
def test_latency_report_lists_experiments_without_samples(
    run, logs, options, boxes, without_samples
):
    run("latency-report", logs=logs.path, **options)
    assert (
        len(read_csv_output(logs, "latency_boxes"))
        == len(read_csv_output(logs, "outcome_shares"))
        == boxes
    )
    assert_rows(logs.read("without_samples"), [(without_samples,)])


def test_append_preserves_existing_lines_and_quarantines_rejected_messages(spark, logs):
    messages = [
        (1, at(0.5), '{"evento": "hit", "datos": {"key": "a,b"}}'),
        (2, at(1), "{"),
    ]
    append_stats_df = log_upkeep.append_messages(
        table(spark, "metric_messages", messages), logs
    )
    assert_rows(append_stats_df, [("hit", 1, 2, 2, 1), ("error", 1, 1, 1, 1)])
    assert read_csv_output(logs, "logs") == [
        {
            "timestamp": "2025-03-03T00:00:00.500000",
            "evento": "hit",
            "key": "a,b",
            "t_res": "",
        },
    ]
    assert_rows(
        logs.read(log_upkeep.REJECTED_MESSAGES_TABLE), [(2, at(1), "bad_json", "{")]
    )


def test_append_preserves_raw_latency_text(spark, folder):
    cases = {
        "0.000431": "0.000431",
        "5.1e-05": "5.1e-05",
        '"n/a"': "n/a",
        '" 0.5"': " 0.5",
        "null": None,
    }
    messages = [
        (1, at(0), f'{{"evento": "hit", "datos": {{"key": "k", "t_res": {value}}}}}')
        for value in cases
    ]
    log_upkeep.append_messages(table(spark, "metric_messages", messages), folder)
    assert_rows(folder.lines().select("t_res"), [(text,) for text in cases.values()])


def test_log_inventory_lists_every_file(logs):
    expected = [
        (f"{RUN}.csv", "ok", 2),
        ("uniform_lfu_25mb.csv", "ok", 1),
        ("zipf_lfu_10mb.csv", "no_data", 0),
        ("notes.txt", "not_csv", 0),
        (LIVE_LOG, "live_log", 2),
    ]
    assert_rows(
        reporting.build_log_inventory(logs).select("file_name", "status", "n_rows"),
        expected,
    )


def test_import_reports_every_file_with_missing_columns(
    spark, run, delivery, tmp_path, caplog
):
    invalid_files = ["b.csv.gz", *(f"bad{i}.csv" for i in range(7))]
    for name in invalid_files[1:]:
        (delivery / name).write_text("latitude\n1")
    run("import-buildings", delivery=delivery, data=tmp_path / "data")
    rejected_df = TableFolder(spark, str(tmp_path / "data")).read(
        "set_aside_deliveries"
    )
    assert_rows(rejected_df.select("file_name"), [(name,) for name in invalid_files])
    assert all(name in caplog.text for name in invalid_files)


def test_latest_download_replaces_log_even_if_shorter(spark, logs):
    rows = [
        (f"{RUN}.csv", 1, "hit"),
        (f"{RUN}.csv", 1, "hit"),
        (f"{RUN}.csv", 2, "error"),
        ("new.csv", 1, "miss"),
    ]
    downloads_df = table(
        spark,
        "log_downloads",
        [
            (0, name, at(time), *make_log_line(0, evento)[1:])
            for name, time, evento in rows
        ],
    )
    first_run_df = log_upkeep.apply_downloads(downloads_df, logs)
    expected = [
        (f"{RUN}.csv", "replaced", at(2), 1, 0, 0, 1),
        ("new.csv", "added", at(1), 1, 0, 1, 0),
    ]
    assert_rows(first_run_df.filter("action <> 'untouched'"), expected)
    assert_rows(
        log_upkeep.apply_downloads(downloads_df, logs).drop("action"),
        collect_sorted_rows(first_run_df.drop("action")),
    )
    assert len(read_csv_output(logs, "log_bundles")) == 2


def test_interrupted_rotation_loses_no_lines(run, logs, monkeypatch, caplog):
    def fail_on_commit(spark, path, text="", create=files.create):
        if "_commits" in path:
            raise InterruptedError
        create(spark, path, text)

    factors = {"distribution": "zipf", "policy": "allkeys-lru", "memory": "10mb"}
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "create", fail_on_commit)
        run("rotate", logs=logs.path, **factors)
    run("rotate", logs=logs.path, **factors)
    assert_rows(logs.lines(f"{RUN}.csv").select("evento"), [("hit",), ("error",)])
    assert_rows(logs.lines(LIVE_LOG), [])
    assert "empty" not in caplog.text
    run("rotate", logs=logs.path, **factors | {"memory": "25mb"})
    assert "the archived log is empty: zipf_lru_25mb.csv" in caplog.text


@pytest.mark.parametrize("options", [{}, {"run_id": "monday"}])
def test_rotation_truncates_plain_csv_live_log_and_is_safe_to_retry(
    run, logs, monkeypatch, options
):
    def raise_interrupted(*_):
        raise InterruptedError

    live_path = Path(logs.path, LIVE_LOG)
    archive_path = Path(logs.path, f"{RUN}.csv")
    options = {
        "logs": logs.path,
        "distribution": "zipf",
        "policy": "allkeys-lru",
        "memory": "10mb",
        **options,
    }
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(log_upkeep, "cut_to_header", raise_interrupted)
        run("rotate", **options)
    run("rotate", **options)
    assert live_path.read_text() == LOG_HEADER

    live_path.write_text(LOG_HEADER + ",miss,k,2\n")
    expected = [
        (LIVE_LOG, "miss"),
        (archive_path.name, "hit"),
        (archive_path.name, "error"),
        ("uniform_lfu_25mb.csv", "miss"),
    ]
    assert_rows(logs.lines().select("file_name", "evento"), expected)
    archive_path.write_text(LOG_HEADER + ",newer,k,3\n")
    assert_rows(logs.lines(archive_path.name).select("evento"), [("newer",)])


def test_raw_json_lines_are_timestamped_collected_and_exported(run, folder, tmp_path):
    (tmp_path / "posted").mkdir()
    (tmp_path / "posted" / "1.jsonl").write_text(
        '{"evento": "hit", "datos": {"key": "a,b", "t_res": 0.25}}\n\n{\n'
    )
    started_at = datetime.now(UTC).replace(microsecond=0, tzinfo=None)
    run("stream-collect", source=tmp_path / "posted", logs=folder.path)
    run("export-log", logs=folder.path, file=tmp_path / "live.csv")
    header, data_line = (tmp_path / "live.csv").read_text().splitlines(keepends=True)
    timestamp, _, rest = data_line.partition(",")
    assert (header, rest) == (LOG_HEADER, 'hit,"a,b",0.25\n')
    assert datetime.fromisoformat(timestamp) >= started_at
    assert_rows(
        folder.read(log_upkeep.REJECTED_MESSAGES_TABLE).select("status", "body"),
        [("bad_json", "{")],
    )


def test_export_table_writes_latest_version_to_single_file(
    spark, run, folder, tmp_path
):
    for n_rows in (9, 3):
        folder.publish("summary", spark.range(n_rows, numPartitions=3))
        run(
            "export-table",
            folder=folder.path,
            table="summary",
            file=tmp_path / "summary.csv",
        )
    header, *rows = (tmp_path / "summary.csv").read_text().splitlines()
    assert (header, sorted(rows)) == ("id", ["0", "1", "2"])


def test_export_table_writes_large_table_to_single_file(spark, run, folder, tmp_path):
    (tmp_path / "wide.csv").write_text("id,text\n")
    folder.publish(
        "wide",
        spark.range(700, numPartitions=3).selectExpr(
            "id", "repeat(' a,\"', 25000) AS text"
        ),
    )
    run("export-table", folder=folder.path, table="wide", file=tmp_path / "wide.csv")
    rows = list(csv.DictReader((tmp_path / "wide.csv").read_text().splitlines()))
    assert sorted(int(row["id"]) for row in rows) == list(range(700))
    assert {row["text"] for row in rows} == {' a,"' * 25000}


def test_batch_requests_are_answered_from_zone_store(
    spark, run, delivery, folder, tmp_path
):
    requests = [make_request(1, 0, "q1", "Z4"), make_request(2, 0, "q5", "Z3", bins=2)]
    table(spark, "zone_requests", requests).write.parquet(str(tmp_path / "requests"))
    run("load-zones", delivery=delivery, output=tmp_path / "zones")
    run(
        "answer",
        requests=tmp_path / "requests",
        zone_store=tmp_path / "zones",
        output=folder.path,
    )
    assert_rows(
        folder.read("answers").select("request_id", "n", "bucket_counts"),
        [(1, 1, None), (2, None, [1, 0])],
    )
    with pytest.raises(ValueError, match="either"):
        run("answer", requests=tmp_path / "requests", output=folder.path)


def test_query_accepts_threshold_and_rejects_unsupported_option(
    run, small_data_dir, folder
):
    run(
        "query",
        name="q1_count",
        data=small_data_dir,
        output=folder.path,
        confidence_min=0.25,
    )
    assert_rows(folder.read("q1_count").select("confidence_min").distinct(), [(0.25,)])
    with pytest.raises(ValueError, match="takes no bins"):
        run("query", name="q1_count", data=small_data_dir, bins=3)


def test_serve_expire_refresh_and_invalidate_share_one_store(
    run, small_data_dir, delivery, folder, capsys
):
    tables = {"requests": "zone_requests", "buildings": "buildings", "zones": "zones"}
    inputs = {
        option: f"{small_data_dir}/{name}.parquet" for option, name in tables.items()
    }
    run("serve", **inputs, store=folder.path, ttl_seconds=30)
    keys = collect_sorted_rows(folder.read("results").select("cache_key"))
    run("expire", store=folder.path, as_of="2030-01-01")
    assert keys
    assert folder.read("results").isEmpty()
    run("refresh", **inputs, store=folder.path, as_of="2030-01-01")
    run("invalidate", delivery=delivery, store=folder.path)
    assert set(collect_sorted_rows(folder.read("results").select("cache_key"))) < set(
        keys
    )
    assert "n_new" in capsys.readouterr().out


def test_query_writes_result_by_name_and_rejects_unknown_name(
    run, small_data_dir, folder
):
    run("query", name="compare_policies", data=small_data_dir, output=folder.path)
    assert folder.read("compare_policies").count() == 1
    with pytest.raises(ValueError, match="q1_count"):
        run("query", name="unknown", data=small_data_dir)


@pytest.mark.parametrize(
    ("command", "inputs", "target", "written"),
    [
        (
            "answer",
            {"requests": "zone_requests", "buildings": "buildings"},
            "output",
            "answers",
        ),
        (
            "stream-answers",
            {"source": "zone_requests", "buildings": "buildings"},
            "output",
            "answers",
        ),
        (
            "stream-serve",
            {"source": "zone_requests", "buildings": "buildings"},
            "store",
            "results",
        ),
        ("stream-dedupe", {"source": "zone_requests"}, "output", "kept_requests"),
        ("stream-sessions", {"source": "zone_requests"}, "output", "sessions"),
        ("stream-ingest", {"source": "metric_messages"}, "logs", "logs"),
        (
            "stream-dashboard",
            {"source": "metric_messages"},
            "output",
            "minutes/minutes",
        ),
        (
            "stream-unreported",
            {"requests": "zone_requests", "messages": "metric_messages"},
            "output",
            "sightings",
        ),
        (
            "stream-zones",
            {"source": "buildings", "zones": "zones"},
            "output",
            "zone_figures",
        ),
        ("stream-summary", {"source": "log_downloads"}, "output", "summary"),
    ],
)
def test_command_populates_output_table(
    spark, run, small_data_dir, tmp_path, command, inputs, target, written
):
    patterns = {option: f"{small_data_dir}/{name}.*" for option, name in inputs.items()}
    run(command, **patterns, **{target: tmp_path})
    path = tmp_path / written
    output = LogFolder(spark, str(path.parent))
    assert not (
        output.lines() if written == "logs" else output.read(path.name)
    ).isEmpty()
