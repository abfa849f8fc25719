"""Tests for WARC record scanning and replica audits. The archives are synthetic and deliberately corrupted."""

import gzip
import hashlib
import random
from itertools import accumulate

import pyarrow as pa
import pytest

from tests.builders import table
from tests.comparison import assert_rows
from tests.llm.corpus import with_extra_columns
from zonemeter.llm import warc
from zonemeter.llm.fixity import audit_replicas, build_forest, compare_roots
from zonemeter.llm.warc import read_record_digests, scan_records

DIGESTS_SCHEMA = "replica string, file string, offset long, length long, record_id string, target_uri string, digest binary"


def make_warc_record(record_id, size=200):
    body = b"WARC/1.1\r\n\x1f\x8b\x08" + random.Random(record_id).randbytes(size)
    header = f"WARC/1.1\r\nWARC-Record-ID: <{record_id}>\r\nwarc-target-uri: http://a.test/{record_id}\r\n"
    return f"{header}Content-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"


@pytest.mark.parametrize("is_gzipped", [False, True])
@pytest.mark.parametrize("range_bytes", [97, 1 << 20])
def test_byte_range_splits_yield_each_record_exactly_once(
    monkeypatch, is_gzipped, range_bytes
):
    monkeypatch.setattr(warc, "_WINDOW", 150)
    records = [
        make_warc_record(record_id, size)
        for record_id, size in enumerate([0, 50, 9000, 1, *range(20, 60)])
    ]
    records = (
        [gzip.compress(record, 0) for record in records] if is_gzipped else records
    )
    reader = pa.BufferReader(b"".join(records))
    starts = range(0, reader.size(), range_bytes)
    actual = [
        record
        for start in starts
        for record in scan_records(reader, start, start + range_bytes, is_gzipped)
    ]
    assert [tuple(record.values()) for record in actual] == [
        (
            offset,
            f"<{record_id}>",
            f"http://a.test/{record_id}",
            len(data),
            hashlib.sha256(data).digest(),
        )
        for record_id, (data, offset) in enumerate(
            zip(records, accumulate(map(len, records), initial=0), strict=False)
        )
    ]


@pytest.mark.parametrize("is_gzipped", [False, True])
def test_non_warc_file_is_read_as_single_record(is_gzipped):
    (record,) = scan_records(
        pa.BufferReader(b"junk \x1f\x8b\x08 junk"), 0, 99, is_gzipped
    )
    assert (record["length"], record["record_id"]) == (13, None)


@pytest.mark.parametrize("is_gzipped", [False, True])
def test_long_headers_are_not_truncated(is_gzipped):
    path = random.Random(0).randbytes(45_000).hex()
    urls = [f"http://a.test/{path[:size]}" for size in (*range(4000, 4100), len(path))]
    records = [
        f"WARC/1.1\r\nWARC-Target-URI: {url}\r\nWARC-Record-ID: <1>\r\n\r\nb\r\n\r\n".encode()
        for url in urls
    ]
    reader = pa.BufferReader(
        b"".join(map(gzip.compress, records) if is_gzipped else records)
    )
    actual = scan_records(reader, 0, reader.size(), is_gzipped)
    assert [(record["record_id"], record["target_uri"]) for record in actual] == [
        ("<1>", url) for url in urls
    ]


@pytest.mark.parametrize("is_gzipped", [False, True])
@pytest.mark.parametrize("size", [100, 6000])
def test_truncated_header_field_is_null(is_gzipped, size):
    full_record = (
        b"WARC/1.1\r\nWARC-Record-ID: <1>\r\nWARC-Target-URI: http://a.test/"
        + b"a" * 9000
        + b"\r\n\r\n"
    )
    data = gzip.compress(full_record, 0) if is_gzipped else full_record
    (record,) = scan_records(pa.BufferReader(data[:size]), 0, size, is_gzipped)
    assert (record["record_id"], record["target_uri"]) == ("<1>", None)


def test_long_header_is_parsed_despite_invalid_gzip_checksum():
    url = "http://a.test/" + "a" * 9000
    data = gzip.compress(
        f"WARC/1.1\r\nWARC-Target-URI: {url}\r\n\r\nbody\r\n\r\n".encode()
    )[:-8] + bytes(8)
    (record,) = scan_records(pa.BufferReader(data), 0, len(data), True)
    assert record["target_uri"] == url


def test_audit_locates_all_corruption_types(spark, tmp_path):
    records = [make_warc_record(record_id) for record_id in range(100, 140)]
    record_size = len(records[0])
    archive = b"".join(records)
    bit_flipped = bytearray(archive)
    bit_flipped[7 * record_size + 150] ^= 1
    common_files = {
        "same.warc.gz": b"".join(gzip.compress(record, mtime=0) for record in records),
        "notes.txt": b"ignored",
    }
    replicas = {
        "home": common_files
        | dict.fromkeys(["a b/%41.warc", "cut.warc", "gap.warc"], archive)
        | {"lost.warc": records[0]},
        "far": common_files
        | {
            "a b/%41.warc": bit_flipped,
            "cut.warc": archive[: -record_size - 9],
            "new.warc": records[1],
        },
    }
    replicas["far"]["gap.warc"] = b"".join(records[:37] + records[38:])
    replicas["twin [1]"] = replicas["home"]
    for replica, files in replicas.items():
        for name, data in files.items():
            (tmp_path / replica / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / replica / name).write_bytes(data)
    digests_df = read_record_digests(
        spark, {name: str(tmp_path / name) for name in replicas}, range_bytes=5000
    )
    result_df = audit_replicas(
        build_forest(digests_df, leaf_bytes=1000, fan_out=4),
        "home",
        ["far", "twin [1]"],
    )
    expected = [
        ("far", "a b/%41.warc", "altered", 7 * record_size, "<107>", "altered", None),
        ("far", "cut.warc", "altered", 38 * record_size, "<138>", "altered", None),
        ("far", "cut.warc", "altered", 39 * record_size, "<139>", "missing", None),
        ("far", "gap.warc", "altered", 37 * record_size, "<137>", "missing", None),
        (
            "far",
            "gap.warc",
            "altered",
            38 * record_size,
            "<138>",
            "moved",
            37 * record_size,
        ),
        (
            "far",
            "gap.warc",
            "altered",
            39 * record_size,
            "<139>",
            "moved",
            38 * record_size,
        ),
        ("far", "lost.warc", "missing", 0, "<100>", "missing", None),
        ("far", "new.warc", "extra", 0, "<101>", "extra", None),
        ("far", "same.warc.gz", "intact", *[None] * 4),
        *(
            ("twin [1]", name, "intact", *[None] * 4)
            for name in replicas["home"]
            if name != "notes.txt"
        ),
    ]
    columns = (
        "replica",
        "file",
        "file_state",
        "offset",
        "record_id",
        "record_state",
        "found_at",
    )
    assert_rows(result_df.select(*columns), expected)


def test_merkle_tree_diff_matches_full_record_comparison(spark):
    rng = random.Random(1)
    primary = {
        (file, offset): rng.randbytes(32)
        for file in "abc"
        for offset in rng.sample(range(100_000), 700)
    }
    secondary = {
        key: rng.choices([digest, rng.randbytes(32)], [99, 1])[0]
        for key, digest in primary.items()
    }
    secondary = {
        key: digest for key, digest in secondary.items() if rng.random() > 0.01
    }
    secondary |= {("b", rng.randrange(200_000)): rng.randbytes(32) for _ in range(9)}
    replicas = {"home": primary, "far": secondary}
    rows = [
        (name, *key, 1, None, None, digest)
        for name in replicas
        for key, digest in replicas[name].items()
    ]
    result_df = audit_replicas(
        build_forest(table(spark, DIGESTS_SCHEMA, rows), leaf_bytes=1000, fan_out=8),
        "home",
        ["far"],
    )
    expected = [
        (
            *key,
            (
                "missing"
                if key not in secondary
                else "extra" if key not in primary else "altered"
            ),
        )
        for key in primary | secondary
        if primary.get(key) != secondary.get(key)
    ]
    assert_rows(result_df.select("file", "offset", "record_state"), expected)


def test_root_hash_orders_by_offset_and_ignores_duplicates_null_keys_and_extra_columns(
    spark,
):
    rows = [
        (replica, "f", offset, 5, None, None, bytes([offset]))
        for replica in "ab"
        for offset in (16, 0)
    ]
    rows += [
        rows[0],
        *(
            (*key, 1, None, None, b"")
            for key in [(None, "f", 1), ("a", None, 1), ("b", "f", None)]
        ),
    ]
    forest = build_forest(
        with_extra_columns(
            table(spark, DIGESTS_SCHEMA, rows), "node", "parent", "found"
        )
    )
    root_hash = hashlib.sha256(b"0,0000000000000000:00,0000000000000010:10").hexdigest()
    assert_rows(
        compare_roots(forest, "a", ["b"]),
        [("b", "f", "intact", root_hash, root_hash, 2)],
    )


def test_audit_of_empty_replicas_returns_no_rows(spark, tmp_path):
    forest = build_forest(
        read_record_digests(spark, {"a": str(tmp_path), "b": str(tmp_path)})
    )
    assert_rows(audit_replicas(forest, "a", ["b"]), [])
