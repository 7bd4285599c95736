"""Warehouse tables, stored as an append-only sequence of immutable Parquet directories.

Each write goes to a new directory, ``<location>/<table>/<number>.<mode>.<load>``, and is committed
once Spark writes ``_SUCCESS`` there. This gives three guarantees:

* Writes are atomic: an interrupted job leaves either the old or the new table, even on an object store.
* A job can read the table it writes to, because existing files are never modified.
* Writes are idempotent: one is skipped if the table already has a commit for the same *load*, the
  caller's name for a unit of work. A job restarted with the same load name resumes where it stopped.

Only one process may write to a table at a time; its threads are serialized by a lock. Accumulated small
commits are compacted into one directory, whose name ends with the first compacted commit's number. This
module never deletes data: files of superseded commits are left to the storage retention policy.
"""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Callable, Sequence
from functools import partial, reduce
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit

from filmlake.operators.changes import conform_to_schema, upsert
from filmlake.schema import Table
from filmlake.session import MAX_CONCURRENT_WRITERS_KEY, run_concurrently, tuned
from filmlake.sources import files
from filmlake.sources.inputs import read_exported_rows, is_exported
from filmlake.sources.scratch import new_scratch_path

# When a table reaches MAX_LIVE_WRITES live commits, the most recent ones are compacted. If merge commits
# exceed MERGED_SHARE_PER_REWRITE of the table's size by then, the whole table is rewritten instead.
MAX_LIVE_WRITES = 16
MERGED_SHARE_PER_REWRITE = 0.05

_LOAD_NAME_PATTERN = r"[A-Za-z0-9_-]+"
_COMMIT_FOLDER_PATTERN = re.compile(
    rf".*/(\d+)\.(create|replace|append|merge)\.({_LOAD_NAME_PATTERN})(?:\.(\d+))?"
)
_DELETED_COLUMN = "_deleted"
# Tables are partitioned by a copy of the partition column, so the data files still contain every column.
_PARTITION_COLUMN = "part"

_table_locks: dict[str, threading.RLock] = {}


class Commit(NamedTuple):
    number: int
    mode: str
    load: str
    path: str
    packed_from: int

    @classmethod
    def at(cls, path: str) -> Commit | None:
        if not (match := _COMMIT_FOLDER_PATTERN.fullmatch(path)):
            return None
        number, mode, load, packed_from = match.groups()
        return cls(int(number), mode, load, path, int(packed_from or number))

    @property
    def is_whole(self) -> bool:
        return self.mode in ("create", "replace")


def generate_load_name() -> str:
    """Generate a unique load name for work that doesn't need to be resumed by name."""
    return uuid.uuid4().hex[:16]


def sort_by_clustering_columns(rows: DataFrame, table: Table) -> DataFrame:
    """Range-partition and sort rows by the table's partition and clustering columns; partition count follows data size.

    The primary key is the last sort key, so a skewed value is spread across multiple partitions.
    """
    sort_columns = list(
        dict.fromkeys(
            filter(
                None, (table.partitioned_by, *table.clustered_by, *table.primary_key)
            )
        )
    )
    return (
        rows.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
        if sort_columns
        else rows.hint("rebalance")
    )


def _repartition_for_write(rows: DataFrame) -> DataFrame:
    """Repartition rows if needed to avoid large per-task sorts during a partitioned write.

    A task that reaches the session's concurrent writer limit sorts all its remaining rows. If there are that
    many partition values, rebalance by the partition column, which bounds task size and splits large partitions.
    """
    max_writers = int(rows.sparkSession.conf.get(MAX_CONCURRENT_WRITERS_KEY))
    partition_values = rows.select(_PARTITION_COLUMN).distinct().take(max_writers)
    return (
        rows
        if len(partition_values) < max_writers
        else rows.hint("rebalance", _PARTITION_COLUMN)
    )


class Warehouse:
    """Reads and writes the tables stored under one location.

    If ``base`` is set to an input directory, tables not yet created here start with that directory's
    rows, which are read in place and never modified. ``followers`` holds callbacks that are invoked
    with the table after each write by this instance.
    """

    def __init__(self, spark: SparkSession, location: str, base: str | None = None):
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.base = base
        self.followers: dict[str, Callable[[Table], None]] = {}
        self._finished: set[Commit] = set()

    @classmethod
    def trial(cls, spark: SparkSession, folder: str, *copied: Table) -> Warehouse:
        """Create a scratch warehouse on top of an input directory, with its own copy of the ``copied`` tables."""
        warehouse = cls(spark, new_scratch_path(spark, "warehouse"), base=folder)
        run_concurrently(
            spark,
            *(
                partial(warehouse.create, table, warehouse.read(table))
                for table in copied
            ),
        )
        return warehouse

    def read(self, table: Table, before: str | None = None) -> DataFrame:
        """Read the table's current state, or its state before the load named by ``before`` wrote to it."""
        commits = self.current_writes(table, before)
        base_commits = list(takewhile(lambda commit: commit.mode != "merge", commits))
        unpartitioned_commits = [
            commit
            for commit in base_commits
            if not (commit.is_whole and table.partitioned_by)
        ]
        dfs = [
            self._scan_partitions(table, commit)
            for commit in base_commits
            if commit not in unpartitioned_commits
        ]
        dfs += (
            [self._scan(table.ddl, unpartitioned_commits)]
            if unpartitioned_commits
            else []
        )
        if (
            self.base is not None
            and is_exported(table)
            and not (commits and commits[0].is_whole)
        ):
            dfs.append(read_exported_rows(self.spark, self.base, table))
        base_df = reduce(DataFrame.union, dfs) if dfs else self._no_rows(table)
        return (
            self._with_merges(table, base_df, commits[len(base_commits) :])
            if len(base_commits) < len(commits)
            else base_df
        )

    def has_written(self, table: Table, load: str) -> bool:
        return self._write_of(self._attempts(table), load) is not None

    def written(self, table: Table, load: str) -> DataFrame | None:
        """Return the rows a load wrote to the table, or None if it has not committed any write to it."""
        commit = self._write_of(self._attempts(table), load)
        if commit and commit.is_whole and table.partitioned_by:
            return self._scan_partitions(table, commit)
        return (
            None
            if commit is None
            else self.spark.read.parquet(files.escape_glob(commit.path)).drop(
                _DELETED_COLUMN
            )
        )

    def last_appended(self, table: Table) -> DataFrame | None:
        """Return the rows of the latest append since the last full snapshot, or None if there is none."""
        appends = [
            commit for commit in self.current_writes(table) if commit.mode == "append"
        ]
        return self._scan(table.ddl, appends[-1:]) if appends else None

    def create(
        self, table: Table, rows: DataFrame | None = None, load: str | None = None
    ) -> DataFrame:
        """Create or recreate the table, discarding its existing rows and load history."""
        return self._write(
            table, "create", self._no_rows(table) if rows is None else rows, load
        )

    def replace(
        self, table: Table, rows: DataFrame, load: str | None = None
    ) -> DataFrame:
        """Overwrite the table's contents with ``rows``."""
        return self._write(table, "replace", rows, load)

    def truncate(self, table: Table) -> DataFrame:
        """Remove all rows from the table, keeping its schema."""
        return self.replace(table, self._no_rows(table))

    def append(
        self,
        table: Table,
        rows: DataFrame,
        load: str | None = None,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Append rows as is, filling missing columns with their defaults.

        Columns in ``keep`` are not part of the table schema, but are returned by this method and by
        ``written``, so later steps of the load can trace each row to its source.
        """
        return self._write(table, "append", rows, load, keep)

    def merge(
        self,
        table: Table,
        rows: DataFrame,
        load: str | None = None,
        deleted: Column | None = None,
    ) -> DataFrame:
        """Upsert ``rows`` by primary key and delete those matching ``deleted``, writing only the changes."""
        changes_df = rows.withColumn(
            _DELETED_COLUMN, lit(False) if deleted is None else deleted.eqNullSafe(True)
        )
        return self._write(table, "merge", changes_df, load, keep=(_DELETED_COLUMN,))

    def compact(self, table: Table) -> None:
        """Rewrite the table if it has merge commits or no full snapshot, so that reads are plain scans."""
        commits = self.current_writes(table)
        if (
            not commits
            or not commits[0].is_whole
            or any(commit.mode == "merge" for commit in commits)
        ):
            self.replace(table, self.read(table))

    def cluster(self, table: Table) -> None:
        """Rewrite the table sorted by its clustering columns, as a substitute for an index.

        Filters on those columns can then skip most of the data, and partial aggregation on them reduces
        shuffle size. The number of files depends on the table's size, not its write history.
        """
        self._write(
            table,
            "replace",
            sort_by_clustering_columns(self.read(table), table),
            None,
            is_ordered=True,
        )

    def current_writes(self, table: Table, before: str | None = None) -> list[Commit]:
        """Return the live commits: the latest full snapshot and later commits not superseded by compaction."""
        attempts = self._attempts(table)
        if cutoff_commit := self._write_of(attempts, before):
            attempts = attempts[: attempts.index(cutoff_commit)]
        live_commits: list[Commit] = []
        for commit in reversed(attempts):
            if live_commits and (
                live_commits[-1].is_whole
                or live_commits[-1].packed_from
                <= commit.number
                < live_commits[-1].number
            ):
                continue
            if self._is_finished(commit):
                live_commits.append(commit)
        return live_commits[::-1]

    def _attempts(self, table: Table) -> list[Commit]:
        """List all commits since the table was last created, including incomplete ones."""
        commits = sorted(
            filter(
                None,
                map(
                    Commit.at,
                    files.children(self.spark, f"{self.location}/{table.name}"),
                ),
            )
        )
        create_commits = (
            commit
            for commit in reversed(commits)
            if commit.mode == "create" and self._is_finished(commit)
        )
        return (
            commits[commits.index(latest_create) :]
            if (latest_create := next(create_commits, None))
            else commits
        )

    def _write_of(self, attempts: list[Commit], load: str | None) -> Commit | None:
        return next(
            (
                commit
                for commit in attempts
                if commit.load == load and self._is_finished(commit)
            ),
            None,
        )

    def _is_finished(self, commit: Commit) -> bool:
        if commit not in self._finished and files.exists(
            self.spark, f"{commit.path}/_SUCCESS"
        ):
            self._finished.add(commit)
        return commit in self._finished

    def _write(
        self,
        table: Table,
        mode: str,
        rows: DataFrame,
        load: str | None,
        keep: Sequence[str] = (),
        is_ordered: bool = False,
    ) -> DataFrame:
        load = generate_load_name() if load is None else load
        if not re.fullmatch(_LOAD_NAME_PATTERN, load):
            raise ValueError(
                f"A load name has only letters, digits, - and _, unlike {load!r}"
            )
        with _table_locks.setdefault(
            f"{self.location}/{table.name}", threading.RLock()
        ):
            attempts = self._attempts(table)
            if self._write_of(attempts, load):
                return self.written(table, load)
            written_df = self._add_folder(
                table,
                f"{mode}.{load}",
                conform_to_schema(rows, table, keep),
                attempts,
                is_ordered,
            )
            if len(attempts) + 1 >= MAX_LIVE_WRITES:
                self._keep_few_folders(table)
            for callback in self.followers.values():
                callback(table)
        return written_df

    def _add_folder(
        self,
        table: Table,
        name: str,
        rows: DataFrame,
        attempts: list[Commit],
        is_ordered: bool = False,
    ) -> DataFrame:
        # Include incomplete commits in the numbering, so a retry never reuses a failed attempt's directory.
        commit_number = max((attempt.number for attempt in attempts), default=0) + 1
        commit = Commit.at(f"{self.location}/{table.name}/{commit_number:08d}.{name}")
        write_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}
        if commit.is_whole and table.partitioned_by:
            partitioned_df = rows.withColumn(
                _PARTITION_COLUMN, col(table.partitioned_by)
            )
            # Without concurrent writers, each task would buffer all its rows to sort them by partition.
            with tuned(rows.sparkSession, MAX_CONCURRENT_WRITERS_KEY):
                partitioned_df = (
                    partitioned_df
                    if is_ordered
                    else _repartition_for_write(partitioned_df)
                )
                partitioned_df.write.partitionBy(_PARTITION_COLUMN).options(
                    **write_options
                ).parquet(commit.path)
            return self._scan_partitions(table, commit)
        rows.write.options(**write_options).parquet(commit.path)
        return (
            self.spark.read.schema(rows.schema)
            .parquet(files.escape_glob(commit.path))
            .drop(_DELETED_COLUMN)
        )

    def _keep_few_folders(self, table: Table) -> None:
        """Compact recent commits, skipping leading ones larger than the rest combined to limit write amplification."""
        commits = self.current_writes(table)
        if len(commits) < MAX_LIVE_WRITES:
            return
        sizes = {commit: files.size(self.spark, commit.path) for commit in commits}
        merge_bytes = sum(sizes[commit] for commit in commits if commit.mode == "merge")
        if merge_bytes > sum(sizes.values()) * MERGED_SHARE_PER_REWRITE:
            self.cluster(table)
            return
        candidates = [commit for commit in commits if not commit.is_whole]
        while len(candidates) > MAX_LIVE_WRITES // 4 and sizes[candidates[0]] > sum(
            map(sizes.get, candidates[1:])
        ):
            del candidates[0]
        mode = "append"
        changes_df = self._changes(table, candidates)
        if any(commit.mode == "merge" for commit in candidates):
            appends_df = changes_df.filter(isnull(_DELETED_COLUMN))
            merges_df = changes_df.filter(~isnull(_DELETED_COLUMN))
            mode = "merge"
            changes_df = upsert(
                appends_df, merges_df, table.primary_key, "_write", deleted=lit(False)
            )
        compacted_df = sort_by_clustering_columns(changes_df.drop("_write"), table)
        self._add_folder(
            table,
            f"{mode}.{generate_load_name()}.{candidates[0].packed_from}",
            compacted_df,
            self._attempts(table),
        )

    def _scan(self, ddl: str, commits: list[Commit]) -> DataFrame:
        return self.spark.read.schema(ddl).parquet(
            *(files.escape_glob(commit.path) for commit in commits)
        )

    def _scan_partitions(self, table: Table, commit: Commit) -> DataFrame:
        """Read a full snapshot so that filters on the table's partition column enable partition pruning."""
        df = self._scan(table.ddl, [commit])
        partition_field = table.field(table.partitioned_by)
        if _PARTITION_COLUMN not in df.columns:
            return df
        return df.withColumn(
            partition_field.name, col(_PARTITION_COLUMN).cast(partition_field.type)
        ).drop(_PARTITION_COLUMN)

    def _changes(self, table: Table, commits: list[Commit]) -> DataFrame:
        """Read appends and merges with their commit number in ``_write``. ``_deleted`` is null only for appended rows."""
        relative_path_sql = "substring_index(_metadata.file_path, '/', -2)"
        commit_number = expr(f"int(substring_index({relative_path_sql}, '.', 1))")
        return self._scan(
            f"{table.ddl}, {_DELETED_COLUMN} boolean", commits
        ).withColumn("_write", commit_number)

    def _with_merges(
        self, table: Table, rows: DataFrame, commits: list[Commit]
    ) -> DataFrame:
        """Apply merge and append commits to ``rows`` in a single join, regardless of how they interleave.

        A row is superseded by any later merge with the same primary key.
        """
        changes_df = self._changes(table, commits)
        rows = rows.withColumn("_write", lit(0)).union(
            changes_df.filter(isnull(_DELETED_COLUMN)).drop(_DELETED_COLUMN)
        )
        merges_df = self._changes(
            table, [commit for commit in commits if commit.mode == "merge"]
        ).filter(~isnull(_DELETED_COLUMN))
        return upsert(
            rows, merges_df, table.primary_key, "_write", col(_DELETED_COLUMN)
        ).drop("_write")

    def _no_rows(self, table: Table) -> DataFrame:
        return conform_to_schema(self.spark.range(0).limit(0), table)
