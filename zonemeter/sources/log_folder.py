"""A folder of CSV event logs, each of which can be appended to, overwritten or truncated independently.

A log's lines are stored in up to three types of location::

    <name>                                     a plain file written by an external process
    logs/version=<commit>/file_name=<name>/    part files with the log header, from single-log writes
    log_bundles/version=<commit>/shard=<n>/    part files with an extra file_name column, from bulk writes

The ``log_catalogue`` table tracks each log's active versions and is joined to the lines, so read and write
costs scale with the number of lines rather than the number of logs.
"""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, pmod, xxhash64

from zonemeter.plans.joins import BROADCAST_THRESHOLD_BYTES, lookup, estimate_row_bytes
from zonemeter.plans.lineage import run_concurrently
from zonemeter.sources import files
from zonemeter.sources.delimited import (
    ParsedFiles,
    HeaderSpec,
    read_delimited_files,
    list_files,
    list_file_names,
)
from zonemeter.sources.table_folder import APPEND, Commit, TableFolder, TableVersion
from zonemeter.sources.tables import empty_table, literal_table

# Log file header and the corresponding table column names.
LOG_HEADER = ("timestamp", "evento", "key", "t_res")
LINE_COLUMNS = ("ts_text", "evento", "cache_key", "t_res")

SINGLES = "logs"
BUNDLES = "log_bundles"
CATALOGUE = "log_catalogue"
NUM_SHARDS = 8

# Version kind that overwrites only the logs it lists. Its catalogue rows store the fingerprint of the
# replaced plain file in ``replaced``, or an empty string if there was none.
_RESTART = "restart"
_CATALOGUE_SCHEMA = (
    "file_name string, place string, log_version string, replaced string"
)
_PLAIN_HEADER = HeaderSpec(LOG_HEADER, optional=("timestamp", "key"), padded=True)


def _shard_id(file_name: Column) -> Column:
    return pmod(xxhash64(file_name), lit(NUM_SHARDS))


def _to_output_columns(lines: DataFrame, file_name: Column) -> DataFrame:
    output_columns = [
        col(column).cast("string").alias(name)
        for column, name in zip(LINE_COLUMNS, LOG_HEADER, strict=True)
    ]
    return lines.select(file_name.alias("file_name"), *output_columns)


def _is_plain_file(only: str | None, file_name: Column, path: Column) -> Column:
    is_versioned = path.rlike(r"/version=\d{10}-")
    return ~is_versioned if only is None else ~is_versioned & (file_name == only)


@dataclass(frozen=True)
class LogFolder(TableFolder):
    """Logs keyed by file name, such as ``zipf_lru_50mb.csv``, stored alongside their report tables.

    Overwriting a log hides its plain file for as long as that file is unchanged. A plain file that is
    modified or created later is treated as newer and supersedes the overwrite.
    """

    def _has_plain_files(self) -> bool:
        table_count = sum(
            files.exists(self.spark, f"{self.path}/{table}")
            for table in self.table_names()
        )
        return (
            files.count_glob_matches(self.spark, self.path, files.VISIBLE_FILES_GLOB)
            > table_count
        )

    def plain_states(self, only: str | None = None) -> DataFrame:
        """Return each plain log's ``file_name``, ``size`` and ``state``, a fingerprint used for change detection."""
        if not self._has_plain_files():
            return empty_table(self.spark, "file_name string, size long, state string")
        listing = list_files(self.spark, self.path, partial(_is_plain_file, only))
        return listing.groupBy("file_name").agg(
            F.sum("size").alias("size"),
            concat_ws("@", F.sum("size"), F.max("modified")).alias("state"),
        )

    def catalogue(self, only: str | None = None) -> DataFrame:
        entries = self.read_or(CATALOGUE, empty_table(self.spark, _CATALOGUE_SCHEMA))
        return entries if only is None else entries.filter(col("file_name") == only)

    def hidden_plain_files(self, only: str | None = None) -> DataFrame:
        """Return the ``file_name`` and ``size`` of plain logs that were replaced and have not changed since."""
        replaced_states = self.catalogue(only).select(
            "file_name", col("replaced").alias("state")
        )
        return (
            self.plain_states(only)
            .join(replaced_states, ["file_name", "state"], "left_semi")
            .drop("state")
        )

    def superseded(self, table: str) -> list[str]:
        if table not in (SINGLES, BUNDLES):
            return super().superseded(table)
        entries = self.catalogue().filter(col("place") == table)
        active_versions = {
            name for (name,) in entries.select("log_version").distinct().collect()
        }
        return [
            version.path
            for version in self.versions(table)
            if version.name not in active_versions
        ]

    def log_names(self) -> DataFrame:
        """Return the ``file_name`` of every log, including empty logs."""
        names = self.catalogue().select("file_name")
        if self._has_plain_files():
            names = names.union(
                list_file_names(self.spark, self.path, partial(_is_plain_file, None))
            )
        return names.distinct()

    def latest_versions(self) -> DataFrame:
        """Return the latest ``log_version`` per ``file_name``, which identifies the log's full contents.

        Logs with a plain file are excluded because plain files can change without a commit.
        """
        latest = (
            self.catalogue()
            .groupBy("file_name")
            .agg(F.max("log_version").alias("log_version"))
        )
        return latest.join(self.plain_states(), "file_name", "left_anti")

    def _written_lines(
        self, only: str | None, skipped: DataFrame | None
    ) -> list[DataFrame]:
        is_superseded = coalesce(col("replaced") != col("state"), lit(False))
        entries = (
            self.catalogue(only)
            .join(self.plain_states(only), "file_name", "left")
            .filter(~is_superseded)
        )
        entries = (
            entries
            if skipped is None
            else entries.join(skipped, "file_name", "left_anti")
        )
        return self.catalogued_lines(entries, only)

    def catalogued_lines(self, entries: DataFrame, only: str | None) -> list[DataFrame]:
        """Read the lines (``file_name`` and ``LOG_HEADER``) for the given catalogue entries, one DataFrame per location."""
        entries = entries.select(
            "place", col("log_version").alias("version"), "file_name"
        ).dropna()
        versions = (
            entries.groupBy("place", "version")
            .agg(F.sum(estimate_row_bytes(entries)).alias("size"))
            .collect()
        )
        join_strategy = (
            "broadcast"
            if sum(row.size for row in versions) <= BROADCAST_THRESHOLD_BYTES
            else "merge"
        )
        line_dfs = []
        for location in sorted({row.place for row in versions}):
            paths = [
                f"{self.path}/{location}/version={row.version}"
                for row in versions
                if row.place == location
            ]
            lines = self.scan(TableVersion(paths[0]), paths)
            if only is not None:
                lines = lines.filter(col("file_name") == only)
                lines = (
                    lines.filter(col("shard") == _shard_id(lit(only)))
                    if location == BUNDLES
                    else lines
                )
            active_lines = lookup(
                lines,
                entries.hint(join_strategy),
                ["file_name", "version"],
                "left_semi",
            )
            line_dfs.append(active_lines.select("file_name", *LOG_HEADER))
        return line_dfs

    def _plain_lines(self, only: str | None) -> ParsedFiles:
        if not self._has_plain_files():
            return ParsedFiles(
                empty_table(
                    self.spark,
                    ", ".join(
                        f"{name} string" for name in ("file_name", *LINE_COLUMNS)
                    ),
                ),
                empty_table(
                    self.spark, "file_name string, missing_columns array<string>"
                ),
            )
        hidden_files = self.hidden_plain_files(only)
        parsed = read_delimited_files(
            self.spark,
            self.path,
            _PLAIN_HEADER,
            partial(_is_plain_file, only),
            hidden_files,
        )
        return ParsedFiles(
            parsed.rows.toDF("file_name", *LINE_COLUMNS), parsed.set_aside
        )

    def scan_logs(
        self, only: str | None = None, skipped: DataFrame | None = None
    ) -> ParsedFiles:
        """Read ``file_name`` and ``LINE_COLUMNS`` as strings from all logs, or from the log named by ``only`` if it exists.

        Plain file columns are resolved by header name, ignoring surrounding whitespace. Files missing the
        outcome or latency column are rejected. Empty fields are null. Reading all logs from a missing folder
        raises ``FileNotFoundError``. Logs in ``latest_versions`` can be excluded by listing their ``file_name``
        in ``skipped``; versions that contain only skipped logs are not opened.
        """
        if only is None and not files.exists(self.spark, self.path):
            raise FileNotFoundError(f"log folder not found: {self.path}")
        plain_logs = self._plain_lines(only)
        return ParsedFiles(
            reduce(
                DataFrame.union, self._written_lines(only, skipped), plain_logs.rows
            ),
            plain_logs.set_aside,
        )

    def lines(self, only: str | None = None) -> DataFrame:
        return self.scan_logs(only).rows


def _write_single_log(
    commit: Commit, kind: str, file_name: str, lines: DataFrame
) -> None:
    # Rebalancing coalesces a small log into one part file and splits a large one across tasks.
    rows = _to_output_columns(lines, lit(file_name)).hint("rebalance")
    version = commit.write_unlisted(
        SINGLES, kind, rows, "csv", partition_by=["file_name"]
    )
    if not files.count_glob_matches(
        lines.sparkSession, version.path, files.VISIBLE_FILES_GLOB
    ):
        partition_path = (
            f"{version.path}/file_name={files.escape_partition_value(file_name)}"
        )
        files.create(
            lines.sparkSession,
            f"{partition_path}/header.csv",
            ",".join(LOG_HEADER) + "\n",
        )


def _build_updated_catalogue(commit: Commit, overwrites: DataFrame) -> DataFrame:
    """Return the catalogue with ``overwrites`` upserted by ``file_name``. A null ``place`` marks an empty log."""
    logs = LogFolder(commit.folder.spark, commit.folder.path)
    new_entries = overwrites.join(logs.plain_states(), "file_name", "left").select(
        "file_name",
        "place",
        "log_version",
        coalesce("state", lit("")).alias("replaced"),
    )
    return (
        logs.catalogue()
        .join(overwrites, "file_name", "left_anti")
        .unionByName(new_entries)
    )


def replace_logs(commit: Commit, lines: DataFrame) -> None:
    """Overwrite each log that appears in ``lines`` (``file_name`` and ``LINE_COLUMNS``) with its new rows.

    Other logs are unchanged.
    """
    rows = _to_output_columns(lines, col("file_name")).withColumn(
        "shard", _shard_id(col("file_name"))
    )
    overwrites = lines.select("file_name").distinct()
    overwrites = overwrites.withColumns(
        {"place": lit(BUNDLES), "log_version": lit(commit.version_name(_RESTART))}
    )
    writes = (
        partial(
            commit.write_unlisted,
            BUNDLES,
            _RESTART,
            rows.hint("rebalance", "shard"),
            "csv",
            ["shard"],
        ),
        partial(
            commit.replace, CATALOGUE, _build_updated_catalogue(commit, overwrites)
        ),
    )
    run_concurrently(lines.sparkSession, writes)


def move_log(commit: Commit, source: str, target: str) -> None:
    """Overwrite the ``target`` log with the lines of ``source``, and truncate ``source``."""
    logs = LogFolder(commit.folder.spark, commit.folder.path)
    version = commit.version_name(_RESTART)
    overwrites = [(target, SINGLES, version, None), (source, None, version, None)]
    # Record the plain file's fingerprint before reading it so concurrently appended lines are never hidden.
    commit.replace(
        CATALOGUE,
        _build_updated_catalogue(
            commit, literal_table(logs.spark, overwrites, _CATALOGUE_SCHEMA)
        ),
    )
    _write_single_log(commit, _RESTART, target, logs.lines(source))


def append_to_log(
    commit: Commit, file_name: str, lines: DataFrame, merge: bool = False
) -> None:
    """Append lines to a log, creating it if needed. Existing data files are not modified.

    Streams append indefinitely, so they set ``merge`` to enable tiered compaction: when catalogue tiers fill up,
    the lines they reference for this log are rewritten into the new version, which supersedes them. The number
    of versions a reader opens then grows logarithmically with the number of appends.
    """
    logs = LogFolder(commit.folder.spark, commit.folder.path)
    tiers, kind = commit.take_full_tiers(CATALOGUE)
    if merge and tiers:
        is_target_log = col("file_name") == file_name
        existing_lines = logs.catalogued_lines(
            reduce(DataFrame.union, tiers).filter(is_target_log), file_name
        )
        lines = reduce(
            DataFrame.union, existing_lines, _to_output_columns(lines, lit(file_name))
        ).toDF("file_name", *LINE_COLUMNS)
        tiers = [tier.filter(~is_target_log) for tier in tiers]
    entry = literal_table(
        lines.sparkSession,
        [(file_name, SINGLES, commit.version_name(APPEND), None)],
        _CATALOGUE_SCHEMA,
    )
    writes = (
        partial(_write_single_log, commit, APPEND, file_name, lines),
        partial(commit.append, CATALOGUE, entry, (tiers, kind)),
    )
    run_concurrently(lines.sparkSession, writes)
