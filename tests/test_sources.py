"""Tests for readers and writers. The corrupt files and malformed lines are synthetic."""

import gzip
import zlib
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.builders import make_log_line, build_event_log_df, settings, table
from tests.comparison import assert_rows
from zonemeter.sources import table_folder
from zonemeter.sources.deliveries import parse_delivery, read_delivery
from zonemeter.sources.log_folder import (
    BUNDLES,
    NUM_SHARDS,
    LogFolder,
    append_to_log,
    replace_logs,
)
from zonemeter.sources.table_folder import TOMBSTONE_COLUMN, ConcurrentWriteError
from zonemeter.sources.tables import default_santiago_zones

HEADER = "latitude,longitude,area_in_meters,confidence"
INPUT_FILES = {
    "a.csv.gz": [
        HEADER,
        "1,2,3,0.5",
        "",
        "\xa0",
        '" 4 ",5,n/a,"0,75",surplus',
        "6,7",
        HEADER,
        ",,,",
        "1,2,3,0.5",
    ],
    "b [ñ]+%41.csv.gz": [
        'shape,confidence,"longitude",latitude,area_in_meters',
        '"P(1, ""x"", 2)",0.9,2,1,3',
        '"P(1, 2,9',
    ],
    "c.csv.gz": ["latitude,longitude,area_in_meters", "1,2,3"],
    "d.csv.gz": ["1,2,3,0.5", HEADER, "1,2,3,0.5"],
}
EXPECTED_ROWS = [
    *[("a.csv.gz", 1.0, 2.0, 3.0, 0.5), ("a.csv.gz", None, None, None, None)] * 2,
    ("a.csv.gz", 4.0, 5.0, None, None),
    ("a.csv.gz", 6.0, 7.0, None, None),
    ("b [ñ]+%41.csv.gz", 1.0, 2.0, 3.0, 0.9),
    ("b [ñ]+%41.csv.gz", None, None, None, None),
]
EXPECTED_SKIPPED_FILES = [("c.csv.gz", ["confidence"]), ("d.csv.gz", HEADER.split(","))]


def test_gzip_columns_are_resolved_by_name(spark, tmp_path):
    for name, lines in INPUT_FILES.items():
        (tmp_path / name).write_bytes(gzip.compress("\r\n".join(lines).encode()))
    delivery = read_delivery(spark, str(tmp_path))
    assert_rows(delivery.rows, EXPECTED_ROWS)
    assert_rows(delivery.set_aside, EXPECTED_SKIPPED_FILES)


def test_reads_header_without_decompressing_whole_file(spark, tmp_path):
    compressed = gzip.compress(
        "\n".join(["latitude", *map(str, range(300_000))]).encode()
    )
    (tmp_path / "cut off.csv.gz").write_bytes(compressed[:-1000])
    assert_rows(
        read_delivery(spark, str(tmp_path)).set_aside.select("file_name"),
        [("cut off.csv.gz",)],
    )


def test_reads_compression_codec_supported_only_by_spark(spark, tmp_path):
    (tmp_path / "a.csv.deflate").write_bytes(
        zlib.compress(f"{HEADER}\n1,2,3,0.5".encode())
    )
    assert_rows(
        read_delivery(spark, str(tmp_path)).rows,
        [("a.csv.deflate", 1.0, 2.0, 3.0, 0.5)],
    )


def test_parsing_lines_table_matches_reading_files(spark):
    lines = [
        (name, line) for name, file_lines in INPUT_FILES.items() for line in file_lines
    ]
    delivery = parse_delivery(
        table(
            spark,
            "building_lines",
            [(line_number, *row) for line_number, row in enumerate(lines)][::-1],
        )
    )
    assert_rows(delivery.rows, EXPECTED_ROWS)
    assert_rows(delivery.set_aside, EXPECTED_SKIPPED_FILES)


def test_only_header_is_dropped_when_file_spans_partitions(spark, tmp_path):
    path = tmp_path / "plain.csv"
    path.write_text("\n".join([HEADER, *(f"{i},0,1,1" for i in range(300))]))
    buildings_df = read_delivery(spark, str(path)).rows.select("file_name", "latitude")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert_rows(buildings_df, [("plain.csv", float(i)) for i in range(300)])


@pytest.mark.parametrize("place", ["absent", "."])
def test_missing_or_empty_delivery_raises(spark, tmp_path, place):
    with pytest.raises(FileNotFoundError):
        read_delivery(spark, str(tmp_path / place))


def test_default_santiago_zones(spark):
    assert_rows(
        default_santiago_zones(spark).filter("zone_id = 'Z3'"),
        [("Z3", "Maipú", -33.53, -33.49, -70.79, -70.74)],
    )


def test_aborted_commit_leaves_tables_unchanged(spark, folder):
    folder.publish("numbers", spark.range(2))
    with pytest.raises(InterruptedError), folder.commit("stopped") as commit:
        commit.replace("numbers", spark.range(5))
        commit.append("others", spark.range(5))
        raise InterruptedError
    assert_rows(folder.read("numbers"), [(0,), (1,)])
    assert not folder.has_table("others")
    assert not folder.has_run("stopped")
    assert_rows(
        folder.publish("numbers", folder.read("numbers").filter("id = 1")), [(1,)]
    )
    assert len(folder.superseded("numbers")) == 1


def test_commit_fails_on_concurrent_write(spark, folder):
    with pytest.raises(ConcurrentWriteError), folder.commit() as commit:
        commit.replace("numbers", spark.range(5))
        folder.publish("numbers", spark.range(1))
    assert_rows(folder.read("numbers"), [(0,)])


def test_upserts_insert_update_and_delete_across_compactions(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(table_folder, "COMPACT_AFTER", 3)
    expected = {}
    for changes in [
        {1: "a", 2: "b", 9: None},
        {1: "c", 2: None},
        {2: "d", 1: None, 3: "e"},
        {3: None},
        {4: "f"},
    ]:
        changes_df = table(spark, "key int, value string", changes.items()).withColumn(
            TOMBSTONE_COLUMN, col("value").isNull()
        )
        with folder.commit() as commit:
            commit.upsert("pairs", changes_df, ["key"])
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert_rows(folder.read("pairs"), expected.items())
    assert len(folder.superseded("pairs")) == 3


def test_appended_versions_use_tiered_compaction(spark, folder, monkeypatch):
    monkeypatch.setattr(table_folder, "COMPACT_AFTER", 2)
    for batch_id in range(7):
        with folder.commit(f"batch/{batch_id}") as commit:
            commit.append("numbers", spark.range(batch_id, batch_id + 1))
    assert_rows(folder.read("numbers"), [(batch_id,) for batch_id in range(7)])
    assert len(folder.superseded("numbers")) == 4
    assert [folder.has_run(f"batch/{batch_id}") for batch_id in (0, 6, 7)] == [
        True,
        True,
        False,
    ]


def test_reading_missing_table_raises(folder):
    with pytest.raises(FileNotFoundError):
        folder.read("numbers")


def test_logs_round_trip_arbitrary_text(spark, tmp_path):
    log_folder = LogFolder(spark, str(tmp_path / "logs {a,b} 100%"))
    values = [
        " padded\t",
        'a,"b"',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf\r",
        "#hash",
        "ñ😀",
        '"',
        "null",
        "x" * 9000,
        None,
    ]
    log_names = ["007", "a b:c=d%20[1]*.csv", "_año.csv"]
    lines = [
        (name, value, value, value, value) for name in log_names for value in values
    ]
    lines.append((log_names[0], "timestamp", "evento", "key", "t_res"))
    with log_folder.commit() as commit:
        replace_logs(commit, build_event_log_df(spark, lines))
    assert_rows(log_folder.lines(), lines)
    for name, new_lines in {log_names[1]: lines[:11], "empty: 100%": []}.items():
        with log_folder.commit() as commit:
            append_to_log(commit, name, build_event_log_df(spark, new_lines))
    assert_rows(log_folder.lines(log_names[1]), lines[11:22] * 2)
    assert_rows(
        log_folder.log_names(), [(name,) for name in [*log_names, "empty: 100%"]]
    )


def test_logs_share_shard_files_and_can_be_replaced_individually(spark, folder):
    def replace_and_get_mtimes(event_type, log_ids):
        with folder.commit() as commit:
            replace_logs(
                commit,
                build_event_log_df(
                    spark,
                    [
                        make_log_line(None, event_type, file_name=f"{n}.csv")
                        for n in log_ids
                    ],
                ),
            )
        return {
            path: path.stat().st_mtime_ns
            for path in Path(folder.path, BUNDLES).rglob("part-*.csv")
        }

    initial_mtimes = replace_and_get_mtimes("hit", range(3000))
    replace_and_get_mtimes("miss", [7])
    assert len(initial_mtimes) == NUM_SHARDS
    assert initial_mtimes.items() < replace_and_get_mtimes("error", [7, 3000]).items()
    assert_rows(folder.lines().groupBy("evento").count(), [("hit", 2999), ("error", 2)])
    assert folder.superseded(BUNDLES) == [folder.versions(BUNDLES)[1].path]


def test_append_and_replace_do_not_modify_plain_log_files(spark, folder):
    root = Path(folder.path)
    root.mkdir()
    plain_logs = {
        "a.csv": " evento , timestamp,t_res,key\nhit,,1,k\n",
        "b.csv": "timestamp,evento,key,t_res\n,hit,,\n",
        "c.csv": "",
    }
    for name, content in plain_logs.items():
        (root / name).write_text(content)
    with folder.commit() as commit:
        append_to_log(
            commit, "a.csv", build_event_log_df(spark, [make_log_line(None, "miss")])
        )
    with folder.commit() as commit:
        replace_logs(
            commit,
            build_event_log_df(
                spark, [make_log_line(None, "error", file_name="b.csv")]
            ),
        )
    expected = [
        ("a.csv", None, "hit", "k", "1"),
        make_log_line(None, "miss", file_name="a.csv"),
        make_log_line(None, "error", file_name="b.csv"),
    ]
    assert_rows(folder.lines(), expected)
    assert_rows(folder.lines("b.csv"), expected[2:])
    assert_rows(folder.log_names(), [(name,) for name in plain_logs])
    assert {name: (root / name).read_text() for name in plain_logs} == plain_logs
