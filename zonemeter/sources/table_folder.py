"""Output folders with atomic multi-table commits.

Spark cannot overwrite a folder atomically, nor one that it is reading. Jobs therefore write every
change to a new subfolder and then commit all of them by creating a single marker file::

    <folder>/<table>/version=<commit>.<replace|append|upsert>/part-*
    <folder>/_commits/<number>

A marker lists the active versions of each table, so readers only need the latest one. An interrupted job
leaves the previous state readable, and a job whose run id is already committed can skip its work. Nothing
is ever deleted; ``superseded`` lists what a retention job may remove. A folder supports one writer at a time.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self
from urllib.parse import quote

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number

from zonemeter.plans.lineage import scratch_folder
from zonemeter.sources import files

REPLACE = "replace"
APPEND = "append"
UPSERT = "upsert"
TOMBSTONE_COLUMN = "_removed"

# Compact after this many upserts, or appended versions in one tier, to limit the files that readers open.
COMPACT_AFTER = 32

# Standard CSV quoting that preserves whitespace and line breaks inside values.
FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "lineSep": "\n",
        "multiLine": True,
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "maxRecordsPerFile": 2_000_000,
    },
}
_LAYOUT_FILE = "_layout.json"


class ConcurrentWriteError(RuntimeError):
    """Raised when another job commits to the folder while this job's commit is in progress."""


@dataclass(frozen=True)
class TableVersion:
    """The files that one commit added to one table."""

    path: str

    @property
    def name(self) -> str:
        return files.base_name(self.path).removeprefix("version=")

    @property
    def commit(self) -> str:
        return self.name.partition(".")[0]

    @property
    def kind(self) -> str:
        return self.path.rpartition(".")[2]


def _apply_changes(
    rows: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    unchanged_df = rows.join(changes_df, list(keys), "left_anti").select(rows.columns)
    return unchanged_df.unionByName(
        changes_df.filter(~col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN),
        allowMissingColumns=True,
    )


@dataclass(frozen=True)
class TableFolder:
    spark: SparkSession
    path: str

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> Self:
        """Return a new, empty folder in the cluster's shared checkpoint directory."""
        return cls(spark, scratch_folder(spark, purpose))

    def _marker(self, commit_number: int) -> str:
        return f"{self.path}/_commits/{commit_number:010d}"

    def _last_number(self) -> int:
        """Find the latest commit number by exponential search. Markers are consecutive, so no listing is needed."""
        commit_number, step = 0, 1
        while files.exists(self.spark, self._marker(commit_number + step)):
            commit_number = commit_number + step
            step = step * 2
        while step := step // 2:
            commit_number += step * files.exists(
                self.spark, self._marker(commit_number + step)
            )
        return commit_number

    def _state(self, commit_number: int) -> dict:
        """Read a commit marker, which holds the ``commit`` name and the active version names of all ``tables``."""
        return (
            json.loads(files.read_text(self.spark, self._marker(commit_number)))
            if commit_number
            else {"tables": {}}
        )

    def _tables(self) -> dict[str, list[str]]:
        return self._state(self._last_number())["tables"]

    def _is_committed(self, commit: str) -> bool:
        commit_number = int(commit.partition("-")[0])
        return (
            files.exists(self.spark, self._marker(commit_number))
            and self._state(commit_number)["commit"] == commit
        )

    def _attempts(self, run_id: str) -> str:
        return f"{self.path}/_runs/id={quote(run_id, safe='')}"

    def has_run(self, run_id: str) -> bool:
        attempts = files.glob_paths(self.spark, self._attempts(run_id), "[0-9]*")
        return any(self._is_committed(files.base_name(attempt)) for attempt in attempts)

    def table_names(self) -> set[str]:
        return set(self._tables())

    def versions(self, table: str) -> list[TableVersion]:
        """List all committed versions of a table, oldest first. Reading the table does not need this listing."""
        all_versions = map(
            TableVersion,
            files.glob_paths(self.spark, f"{self.path}/{table}", "version=*"),
        )
        return [
            version for version in all_versions if self._is_committed(version.commit)
        ]

    def _current_versions(self, table: str) -> list[TableVersion]:
        if not (version_names := self._tables().get(table)):
            raise FileNotFoundError(
                f"nothing named {table} has been written to {self.path}"
            )
        return [
            TableVersion(f"{self.path}/{table}/version={name}")
            for name in version_names
        ]

    def superseded(self, table: str) -> list[str]:
        """List the paths of a table's committed versions that ``read`` no longer needs."""
        active_names = {version.name for version in self._current_versions(table)}
        return [
            version.path
            for version in self.versions(table)
            if version.name not in active_names
        ]

    def has_table(self, table: str) -> bool:
        return table in self._tables()

    def _layout(self, version: TableVersion) -> dict:
        return json.loads(files.read_text(self.spark, f"{version.path}/{_LAYOUT_FILE}"))

    def scan(
        self,
        reference_version: TableVersion,
        paths: Sequence[str],
        extra_columns: str = "",
    ) -> DataFrame:
        """Read version or partition paths using the layout of ``reference_version``, adding a ``version`` column."""
        layout = self._layout(reference_version)
        with files.few_listing_tasks(self.spark):
            return self.spark.read.load(
                [files.escape_glob(path) for path in paths],
                layout["format"],
                f"{layout['schema']}, {extra_columns} version string",
                basePath=reference_version.path.rpartition("/")[0],
                **FORMAT_OPTIONS[layout["format"]],
            )

    def read(self, table: str) -> DataFrame:
        """Read the table as of the latest commit."""
        versions = self._current_versions(table)
        latest_version = versions[-1]
        layout = self._layout(latest_version)
        base_paths = [version.path for version in versions if version.kind != UPSERT]
        df = self.scan(latest_version, base_paths).select(layout["columns"])
        if upsert_paths := [
            version.path for version in versions if version.kind == UPSERT
        ]:
            dedup_window = Window.partitionBy(*layout["keys"]).orderBy(desc("version"))
            changes_df = (
                self.scan(latest_version, upsert_paths, f"{TOMBSTONE_COLUMN} boolean,")
                .withColumn("_age", row_number().over(dedup_window))
                .filter(col("_age") == 1)
            )
            df = _apply_changes(df, changes_df.drop("_age", "version"), layout["keys"])
        return df

    def read_or(self, table: str, initial: DataFrame) -> DataFrame:
        """Read the table, or return ``initial`` if it does not exist yet."""
        return self.read(table) if self.has_table(table) else initial

    def load_model(self, name: str) -> PipelineModel:
        """Load the latest model saved under ``name``."""
        return PipelineModel.load(self._current_versions(name)[-1].path)

    @contextmanager
    def commit(self, run_id: str | None = None) -> Iterator["Commit"]:
        """Stage changes, at most one per table, and commit them atomically if the block exits without an error."""
        commit_number = self._last_number() + 1
        commit = Commit(
            self,
            f"{commit_number:010d}-{uuid.uuid4().hex[:8]}",
            self._state(commit_number - 1)["tables"],
        )
        yield commit
        if run_id:
            files.create(self.spark, f"{self._attempts(run_id)}/{commit.name}")
        state = json.dumps({"commit": commit.name, "tables": commit.tables})
        if not files.create_at_once(self.spark, self._marker(commit_number), state):
            raise ConcurrentWriteError(
                f"{self.path} was changed by another job; nothing was committed"
            )

    def publish(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table in its own commit and read it back."""
        with self.commit() as commit:
            commit.replace(table, rows)
        return self.read(table)


@dataclass(frozen=True)
class Commit:
    """The staged changes of one run. Readers of ``folder`` do not see them until the commit completes."""

    folder: TableFolder
    name: str
    tables: dict[str, list[str]]

    def version_name(self, kind: str) -> str:
        return f"{self.name}.{kind}"

    def _version(self, table: str, name: str) -> TableVersion:
        return TableVersion(f"{self.folder.path}/{table}/version={name}")

    def write_unlisted(
        self,
        table: str,
        kind: str,
        rows: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        keys: Sequence[str] = (),
    ) -> TableVersion:
        """Write a version without registering it for ``read``, for callers that track their own versions."""
        self.tables.setdefault(table, [])
        path = self._version(table, self.version_name(kind)).path
        rows.write.save(
            path,
            file_format,
            partitionBy=list(partition_by),
            **FORMAT_OPTIONS[file_format],
        )
        schema = rows.drop(TOMBSTONE_COLUMN).schema.toNullable()
        layout = {
            "format": file_format,
            "schema": schema.toDDL(),
            "columns": schema.names,
            "keys": list(keys),
        }
        files.create(self.folder.spark, f"{path}/{_LAYOUT_FILE}", json.dumps(layout))
        return TableVersion(path)

    def replace(
        self,
        table: str,
        rows: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> None:
        self.tables[table] = [
            self.write_unlisted(table, REPLACE, rows, file_format, partition_by).name
        ]

    def take_full_tiers(self, table: str) -> tuple[list[DataFrame], str]:
        """Unregister the tiers due for compaction, and return their rows and the version kind to append them as.

        Compaction is tiered: each full tier is merged into the next, so a row is rewritten only a few times.
        """
        version_names, kind, tier_dfs = self.tables.get(table, []), APPEND, []
        while (
            len(tier := [name for name in version_names if name.endswith(f".{kind}")])
            >= COMPACT_AFTER - 1
        ):
            tier_versions = [self._version(table, name) for name in tier]
            tier_dfs.append(
                self.folder.scan(
                    tier_versions[-1], [version.path for version in tier_versions]
                )
            )
            version_names, kind = [
                name for name in version_names if name not in tier
            ], f"{kind}-merged"
        self.tables[table] = version_names
        return tier_dfs, kind

    def append(
        self,
        table: str,
        rows: DataFrame,
        tiers: tuple[list[DataFrame], str] | None = None,
    ) -> None:
        """Append rows to an unkeyed table and compact its full tiers, which the caller may pass in pre-filtered."""
        tier_dfs, kind = tiers or self.take_full_tiers(table)
        for tier_df in tier_dfs:
            rows = rows.union(tier_df.select(rows.columns))
        self.tables[table].append(
            self.write_unlisted(
                table, kind, rows.hint("rebalance") if tier_dfs else rows
            ).name
        )

    def upsert(
        self,
        table: str,
        rows: DataFrame,
        keys: Sequence[str],
        base_df: DataFrame | None = None,
    ) -> None:
        """Insert or replace rows, one per key. A row whose ``TOMBSTONE_COLUMN`` is true deletes its key.

        If ``base_df`` is given, the changes are applied to it instead of the table's current contents.
        """
        changes_df = (
            rows
            if TOMBSTONE_COLUMN in rows.columns
            else rows.withColumn(TOMBSTONE_COLUMN, lit(False))
        )
        if (
            base_df is None
            and 0 < len(version_names := self.tables.get(table, [])) < COMPACT_AFTER
        ):
            self.tables[table] = [
                *version_names,
                self.write_unlisted(table, UPSERT, changes_df, keys=keys).name,
            ]
        else:
            target_df = (
                self.folder.read_or(table, rows.drop(TOMBSTONE_COLUMN).limit(0))
                if base_df is None
                else base_df
            )
            self.replace(table, _apply_changes(target_df, changes_df, keys))

    def save_model(self, name: str, model: PipelineModel) -> None:
        self.tables[name] = [self.version_name(REPLACE)]
        model.save(self._version(name, self.version_name(REPLACE)).path)
