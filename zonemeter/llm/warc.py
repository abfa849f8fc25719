"""Read plain or per-record gzipped WARC files and compute a digest of each record's stored bytes.

Declared lengths are unreliable in a corrupt file, so records are delimited by their start markers: a header after
a blank line, or a gzip member that starts with a header. Every byte belongs to exactly one record, corruption is
isolated to the affected record, and multiple tasks can read byte ranges of the same file. A payload that embeds
a WARC file is split into multiple records, consistently across replicas.
"""

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from contextlib import suppress
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    regexp_replace,
    sequence,
    substr,
)
from pyspark.sql.pandas.types import from_arrow_schema

from zonemeter.llm.tasks import count_parts, batch_by_weight
from zonemeter.sources import files
from zonemeter.sources.whole_files import resolve_filesystem

_PLAIN_START = re.compile(rb"WARC/(?<=\r\n\r\nWARC/)\d\.\d{1,3}\r\n[\w-]{1,64}:")
_GZIP_START = re.compile(rb"\x1f\x8b\x08")
_FIELD_PATTERNS = {
    name: re.compile(rb"\r\n" + header + rb":[ \t]*([^\r\n]*)", re.IGNORECASE)
    for name, header in (
        ("record_id", b"WARC-Record-ID"),
        ("target_uri", b"WARC-Target-URI"),
    )
}

# Read windows overlap to provide enough lookbehind and lookahead to detect the start of a record.
_WINDOW, _BEHIND, _HEAD = 4 << 20, 4, 4096

# Headers longer than _HEAD are read in chunks. The overlap must exceed the length of a field name.
_OVERLAP = 32
_RECORDS_PER_BATCH = 4096

RECORD_SCHEMA = pa.schema(
    {
        "replica": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
        "digest": pa.binary(),
    }
)


def _decode_head(stored: bytes, is_gzipped: bool) -> bytes:
    try:
        return (
            zlib.decompressobj(wbits=31).decompress(stored, _HEAD)
            if is_gzipped
            else stored
        )
    except zlib.error:
        return _decode_head(stored[: len(stored) // 2], is_gzipped)


def _decompress_member(pieces: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress one gzip member, yielding its content up to the first decompression error."""
    decompressor = zlib.decompressobj(wbits=31)
    for piece in pieces:
        snapshot = decompressor.copy()
        try:
            yield decompressor.decompress(piece)
        except zlib.error:
            with suppress(zlib.error):
                yield from (snapshot.decompress(bytes([byte])) for byte in piece)
            return
        if decompressor.eof:
            return


def _parse_header_fields(pieces: Iterable[bytes]) -> dict:
    """Parse a header up to its blank line, buffering only the required fields. Truncated fields are null."""
    fields = dict.fromkeys(_FIELD_PATTERNS)
    buffer = []
    in_value = False
    for piece in pieces:
        buffer.append(piece)
        if in_value and b"\r" not in piece and b"\n" not in piece:
            continue
        header, blank_line, _ = b"".join(buffer).partition(b"\r\n\r\n")
        buffer, in_value = [header[-_OVERLAP:]], False
        for name, pattern in _FIELD_PATTERNS.items():
            if fields[name] is None and (match := pattern.search(header)):
                if blank_line or match.end() < len(header):
                    fields[name] = match[1].decode(errors="replace")
                else:
                    buffer, in_value = [match[0]], True
        if blank_line:
            break
    return fields


def _read_record(
    source: pa.NativeFile, offset: int, head: bytes, end: int, is_gzipped: bool
) -> dict:
    """Return a record's offset, length and header fields, rereading the file only if the header exceeds ``head``."""
    pieces = [head]
    if b"\r\n\r\n" not in head:
        raw_pieces = (
            source.read_at(min(_HEAD, end - position), position)
            for position in range(offset, end, _HEAD)
        )
        pieces = _decompress_member(raw_pieces) if is_gzipped else raw_pieces
    return {"offset": offset, **_parse_header_fields(pieces), "length": end - offset}


def scan_records(
    source: pa.NativeFile, start: int, end: int, is_gzipped: bool
) -> Iterator[dict]:
    """Yield the records that start in a byte range, reading each to its end. Offset 0 always starts a record."""
    current_record = None
    hasher = hashlib.sha256()
    file_size = source.size()
    for window_start in range(start, file_size, _WINDOW):
        base = max(0, window_start - _BEHIND)
        data = source.read_at(min(_BEHIND + _WINDOW + _HEAD, file_size - base), base)
        position, stop = (
            window_start - base,
            min(window_start + _WINDOW, file_size) - base,
        )
        starts = [
            match.start()
            for match in (_GZIP_START if is_gzipped else _PLAIN_START).finditer(
                data, position
            )
        ]
        for record_start in sorted({0, *starts}) if window_start == 0 else starts:
            head = _decode_head(data[record_start : record_start + _HEAD], is_gzipped)
            if record_start >= stop or not (
                head.startswith(b"WARC/") or base + record_start == 0
            ):
                continue
            if current_record:
                hasher.update(data[position:record_start])
                yield _read_record(
                    source, *current_record, base + record_start, is_gzipped
                ) | {"digest": hasher.digest()}
            if base + record_start >= end:
                return
            current_record, hasher, position = (
                (base + record_start, head),
                hashlib.sha256(),
                record_start,
            )
        if not current_record and base + stop >= end:
            return
        hasher.update(data[position:stop])
    if current_record:
        yield _read_record(source, *current_record, file_size, is_gzipped) | {
            "digest": hasher.digest()
        }


def _scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in (row for batch in batches for row in batch.to_pylist()):
        filesystem, path = resolve_filesystem(split["path"])
        with filesystem.open_input_file(path) as source:
            records = scan_records(
                source, split["start"], split["end"], path.endswith(".gz")
            )
            for record_batch in batch_by_weight(
                records, lambda _: 1, _RECORDS_PER_BATCH
            ):
                yield pa.RecordBatch.from_pylist(
                    [split | record for record in record_batch], RECORD_SCHEMA
                )


def _list_warc_files(spark: SparkSession, replica: str, folder: str) -> DataFrame:
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    absolute_path = regexp_replace("path", r"^[^/]*(//[^/]*)?", "")
    relative_path = substr(
        absolute_path, lit(len(files.absolute_path(spark, folder).rstrip("/")) + 2)
    )
    files_df = reader.load(files.escape_glob(folder))
    return files_df.select(
        lit(replica).alias("replica"), relative_path.alias("file"), "path", "length"
    )


def read_record_digests(
    spark: SparkSession, replicas: Mapping[str, str], range_bytes: int = 128 << 20
) -> DataFrame:
    """Return one row per record in the ``.warc`` and ``.warc.gz`` files under each replica's folder.

    The columns are ``replica``, ``file`` (relative to the folder), ``offset`` and ``length`` in stored bytes,
    ``record_id`` and ``target_uri`` (null if unreadable), and the SHA-256 ``digest``. Tasks stream splits of
    ``range_bytes`` without buffering whole records. An empty file yields no records; a non-WARC file yields one.
    """
    files_df = reduce(
        DataFrame.union,
        (
            _list_warc_files(spark, replica, folder)
            for replica, folder in replicas.items()
        ),
    )
    starts = explode(
        sequence(lit(0), greatest(col("length") - 1, lit(0)), lit(range_bytes))
    )
    splits_df = files_df.withColumn("start", starts).withColumn(
        "end", col("start") + range_bytes
    )
    total_bytes = files_df.agg(F.sum("length")).first()[0] or 0
    n_partitions = max(
        spark.sparkContext.defaultParallelism, count_parts(total_bytes, range_bytes)
    )
    return splits_df.repartition(n_partitions).mapInArrow(
        _scan_ranges, from_arrow_schema(RECORD_SCHEMA)
    )
