"""Atomic writes of plain files at fixed paths: readers see either the old content or the new, never a partial file.

Each file is staged in a hidden folder next to its destination and then renamed into place. For bulk writes, lines are
sorted globally, which spreads a large file over many tasks, and each task writes its range of each file as a part
file. The only single-task step is concatenating a file's parts into its staging file. Files known to be small need no
global ordering, so they are hash-partitioned by name and sorted within partitions.

Files are opened through PyArrow, so they must be on a mounted file system or a store that it can access.
"""

import hashlib
import io
import posixpath
import re
import sys
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter
from shutil import copyfileobj
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from zonemeter.plans.lineage import materialize

_COPY_BUFFER_BYTES = 4 << 20
_MAX_NAME_LENGTH = 240
# Target lines per task when sorting small files, and the minimum number of them that fit in an average partition.
_LINES_PER_TASK = 500_000
_FILES_PER_SHARE = 4

# Matches anything that allows path traversal or makes Spark treat a name as hidden, compressed, a glob or a URI scheme.
_RESERVED_SUFFIXES = "bz2|deflate|gz|gzip|lz4|snappy|zst|zstd|_COPYING_"
_UNSAFE_NAME_PATTERN = re.compile(
    rf"[\x00-\x1f%/\\:*?\[\]{{}}]|\A[._]|\.(?=(?:{_RESERVED_SUFFIXES})\Z)",
    re.IGNORECASE,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to a PyArrow file system and a path within it, for tasks that open files."""
    scheme = urlsplit(path).scheme
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return (
        fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", path))
        if scheme
        else (fs.LocalFileSystem(), path)
    )


def entry_name(name: str) -> str:
    """Escape any string into a collision-free, non-hidden file name. Safe names are returned unchanged."""
    escaped_name = _UNSAFE_NAME_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", name)
    if 0 < len(escaped_name.encode()) <= _MAX_NAME_LENGTH:
        return escaped_name
    return f"{escaped_name[:40]}%-{hashlib.sha256(name.encode()).hexdigest()}"


@dataclass(frozen=True)
class Drafts:
    """A hidden per-run staging folder inside the destination ``folder``."""

    folder: str
    name: str

    @classmethod
    @contextmanager
    def inside(cls, folder: str) -> Iterator["Drafts"]:
        """Create a staging folder and delete it when the block exits."""
        drafts = cls(
            folder if urlsplit(folder).scheme else posixpath.abspath(folder),
            f"_drafts-{uuid.uuid4().hex}",
        )
        file_system, staging_dir = resolve_filesystem(f"{drafts.folder}/{drafts.name}")
        file_system.create_dir(staging_dir)
        try:
            yield drafts
        finally:
            file_system.delete_dir(staging_dir)

    @contextmanager
    def writing(self) -> Iterator[tuple[str, pa.NativeFile]]:
        """Yield the path and output stream of a new staging file. Task attempts never share a file."""
        file_system, path = resolve_filesystem(
            f"{self.folder}/{self.name}/{uuid.uuid4().hex}"
        )
        with file_system.open_output_stream(path) as stream:
            yield path, stream

    @contextmanager
    def replacing(self, entry: str) -> Iterator[pa.NativeFile]:
        """Yield an output stream whose content replaces the file ``entry`` if the block exits without an error."""
        with self.writing() as (staging_path, stream):
            yield stream
        file_system, folder = resolve_filesystem(self.folder)
        file_system.move(staging_path, f"{folder}/{entry}")


def _iter_file_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield the file name and concatenated text of each run of consecutive lines from the same file."""
    for batch in batches:
        runs = pc.run_end_encode(batch["file_name"])
        for name, (start, end) in zip(
            runs.values.to_pylist(), pairwise([0, *runs.run_ends.to_pylist()])
        ):
            lines = pa.ListArray.from_arrays([start, end], batch["text"])
            yield name, pc.binary_join(lines, pa.scalar("", batch["text"].type))[
                0
            ].as_buffer()


def _write_part_files(
    drafts: Drafts, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for name, chunks in groupby(_iter_file_chunks(batches), itemgetter(0)):
        with drafts.writing() as (part_path, stream):
            for _, text in chunks:
                stream.write(text)
        yield pa.record_batch(
            {
                "file_name": [name],
                "place": [TaskContext.get().partitionId()],
                "piece": [part_path],
            }
        )


def _commit_files(
    drafts: Drafts, escaped: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, _ = resolve_filesystem(drafts.folder)
    for file in (row for batch in batches for row in batch.to_pylist()):
        entry = entry_name(file["file_name"]) if escaped else file["file_name"]
        with drafts.replacing(entry) as stream:
            stream.write(file["header"].encode())
            for part_path in file["pieces"] or ():
                with file_system.open_input_stream(part_path) as source:
                    copyfileobj(source, stream, _COPY_BUFFER_BYTES)
        yield pa.record_batch({"file_name": [file["file_name"]], "entry": [entry]})


def _partition_and_sort_lines(
    lines_df: DataFrame,
    sort_columns: Sequence[str],
    sizes: DataFrame | None,
    num_partitions: int,
) -> list[DataFrame]:
    """Return DataFrames in which each file's lines are contiguous and sorted when read in partition order."""

    def sort_globally(df: DataFrame) -> DataFrame:
        # Break ties by source partition id so that many identical lines do not skew a single task.
        return df.withColumn("_origin", spark_partition_id()).orderBy(
            "file_name", *sort_columns, "text", "_origin"
        )

    if sizes is None:
        return [sort_globally(lines_df)]
    total_lines = sizes.agg(F.sum("lines")).first()[0] or 0
    num_tasks = max(num_partitions, total_lines // _LINES_PER_TASK)
    # There are at most a few large files per task, so their names can be inlined in the query plan.
    large_files = (
        sizes.filter(col("lines") * (_FILES_PER_SHARE * num_tasks) > total_lines)
        .select("file_name")
        .collect()
    )
    is_large = col("file_name").isin([name for (name,) in large_files])
    # File names often share a prefix, so sorting by their hash first makes comparisons much faster.
    small_files_df = (
        lines_df.filter(~is_large)
        .repartition(num_tasks, "file_name")
        .withColumn("_file", xxhash64("file_name"))
    )
    return [
        sort_globally(lines_df.filter(is_large)),
        small_files_df.sortWithinPartitions(
            "_file", "file_name", *sort_columns, "text"
        ),
    ]


def write_files(
    headers_df: DataFrame,
    lines_df: DataFrame,
    folder: str,
    sort_columns: Sequence[str] = (),
    escaped: bool = True,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Write one file per ``file_name``: its ``header``, then its ``text`` lines sorted by ``sort_columns`` and text.

    Returns each ``file_name`` with its ``entry`` in the folder, escaped by ``entry_name`` unless ``escaped`` is false,
    in which case the names must already be safe. Other files in the folder are unaffected. No file is replaced until
    all lines have been computed. If ``sizes`` gives the number of ``lines`` per ``file_name``, only large files are
    sorted globally.
    """
    num_partitions = int(lines_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_dfs = [
        df.select("file_name", "text")
        for df in _partition_and_sort_lines(
            lines_df, sort_columns, sizes, num_partitions
        )
    ]
    with Drafts.inside(folder) as drafts:
        write_parts = partial(_write_part_files, drafts)
        schema = "file_name string, place long, piece string"
        parts_df = reduce(
            DataFrame.union, (df.mapInArrow(write_parts, schema) for df in sorted_dfs)
        )
        part_paths = sort_array(collect_list(struct("place", "piece")))["piece"].alias(
            "pieces"
        )
        files_df = headers_df.join(
            parts_df.groupBy("file_name").agg(part_paths), "file_name", "left"
        )
        # Repartition by hash: by name, Spark would reuse the join's tiny shuffle and coalesce all copying into one task.
        repartitioned_df = files_df.repartition(num_partitions, xxhash64("file_name"))
        return materialize(
            repartitioned_df.mapInArrow(
                partial(_commit_files, drafts, escaped),
                "file_name string, entry string",
            )
        )


def cut_to_header(path: str, size: int) -> None:
    """Truncate a CSV file to its header, preserving any lines appended after the first ``size`` bytes."""
    (folder, entry), (file_system, resolved_path) = posixpath.split(
        path
    ), resolve_filesystem(path)
    with Drafts.inside(folder) as drafts, drafts.replacing(entry) as stream:
        with io.BufferedReader(file_system.open_input_file(resolved_path)) as source:
            stream.write(source.readline())
            source.seek(max(size, source.tell()))
            copyfileobj(source, stream, _COPY_BUFFER_BYTES)
