"""Parquet tables with atomic commits, so jobs can rerun without losing or duplicating rows.

Each write goes to a new subfolder, a *commit*, which becomes visible once the manifest with the
same number references it. Partial writes are never read, readers are isolated from writers, and
nothing is deleted or overwritten. A table supports only one writer at a time.
"""

import json
import re
from bisect import bisect
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

from marketbars.sources.files import Folder

_LABEL_PATTERN = re.compile(r"[\w-]+")
_MANIFEST_PATH_TEMPLATE = "_manifests/{}.json"
_COMMITS_PER_MANIFEST = 100
_INTERNAL_COLUMNS = _COMMIT_COLUMN, _PART_COLUMN = "_commit", "_part"
_NUM_PARTS = 4096


class ReadableTable(Protocol):
    """Interface for a read-only table."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all rows in the table."""


class Table(ReadableTable, Protocol):
    """Interface for a writable price table, backed by a folder or a database."""

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows, creating the table if needed. Labelled writes are idempotent."""


class _Commit(NamedTuple):
    number: int
    replaces_from: int
    name: str


@dataclass(frozen=True)
class FolderTable:
    """A Parquet table that supports appends and full replacement."""

    path: str

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows, unless a write with the same label has already been committed."""
        if not (label and self.holds(df.sparkSession, label)):
            self._write(df, label)

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with `df` and return the stored rows."""
        path = self._write(df, replaces_from=0)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return a snapshot of the table, unaffected by later writes."""
        return spark.read.parquet(*self._live_paths(spark))

    def read_commit(self, spark: SparkSession, label: str) -> DataFrame:
        """Return the rows committed with the given label."""
        return spark.read.parquet(f"{self.path}/{self._labelled(spark, label)}").drop(
            *_INTERNAL_COLUMNS
        )

    def exists(self, spark: SparkSession) -> bool:
        """Return whether any write has been committed."""
        return Folder(spark, self.path).exists(_MANIFEST_PATH_TEMPLATE.format(0))

    def holds(self, spark: SparkSession, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self._labelled(spark, label) is not None

    def superseded_folders(self, spark: SparkSession) -> list[str]:
        """List the superseded and failed commits that new readers don't need, for a retention job.

        Deleting a commit also deletes its label, so retain any that a stopped stream may replay.
        """
        live = self._live_commits(spark)
        stale = set(Folder(spark, self.path).names("commit*/*")) - {
            commit.name for commit in live
        }
        return [
            f"{self.path}/{n}"
            for n in sorted(stale)
            if live and _parse_commit_number(n) <= live[0].number
        ]

    def _labelled(self, spark: SparkSession, label: str) -> str | None:
        folder = Folder(spark, self.path)
        attempts = folder.names(f"commit-{label}/*")
        committed = (
            commit.name
            for name in attempts
            for commit in _read_manifest(folder, _parse_commit_number(name))[:1]
        )
        return next((name for name in committed if name in attempts), None)

    def _live_commits(self, spark: SparkSession) -> list[_Commit]:
        """Return the commits that have not been superseded, newest first."""
        folder = Folder(spark, self.path)
        live = _read_manifest(folder, _count_commits(folder) - 1)
        while live and live[-1].replaces_from:
            live += _read_manifest(folder, live[-1].replaces_from - 1, must_exist=True)
        return live

    def _live_paths(self, spark: SparkSession) -> list[str]:
        paths = [f"{self.path}/{commit.name}" for commit in self._live_commits(spark)]
        if not paths:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        return paths

    def _write(
        self, df: DataFrame, label: str | None = None, replaces_from: int | None = None
    ) -> str:
        if label and not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"A label holds only letters, digits, '_' and '-', not {label!r}"
            )
        folder = Folder(df.sparkSession, self.path)
        commit_number = _count_commits(folder)
        start = commit_number if replaces_from is None else replaces_from
        name = f"{f'commit-{label}' if label else 'commit'}/{commit_number}.{uuid4().hex[:8]}"
        self._stored_form(df, commit_number).write.parquet(f"{self.path}/{name}")
        live = [_Commit(commit_number, start, name), *_read_manifest(folder, start - 1)]
        folder.write_text(
            _MANIFEST_PATH_TEMPLATE.format(commit_number),
            json.dumps(live[:_COMMITS_PER_MANIFEST]),
        )
        return f"{self.path}/{name}"

    def _stored_form(self, df: DataFrame, commit_number: int) -> DataFrame:
        return df


@dataclass(frozen=True)
class KeyedTable(FolderTable):
    """A merge-on-read table in which new rows replace all earlier rows with the same key.

    An upsert writes only its own rows, regardless of table size. Reads resolve the current rows
    for each key, and commits are compacted whenever there are more than `max_commits`.

    Keys must not be null. With `precedence`, each upsert must have one row per key, and the row
    with the highest values in those columns is kept, regardless of write order.
    """

    key: Sequence[str]
    precedence: Sequence[str] = ()
    max_commits: int = 16

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Delegate to `upsert`."""
        self.upsert(df, label)

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Insert or replace rows by key, unless this label has already been committed."""
        super().append(df, label)
        commits = self._live_commits(df.sparkSession)
        if len(commits) > self.max_commits:
            self._merge(df.sparkSession, commits)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current rows for every key."""
        return self._resolve(spark, self._live_paths(spark))

    def with_current_rows(self, df: DataFrame) -> DataFrame:
        """Union `df` with the table's current rows for the same keys.

        Files are sorted by the key's hash bucket, so the scan skips buckets without these keys.
        """
        spark = df.sparkSession
        if not self.exists(spark):
            return df
        buckets = [row[0] for row in df.select(self._part()).distinct().collect()]
        reader = spark.read.schema(self._stored_form(df, 0).schema)
        pruned = reader.parquet(*self._live_paths(spark)).filter(
            col(_PART_COLUMN).isin(buckets)
        )
        matched = pruned.join(df.select(*self.key).distinct(), [*self.key], "semi")
        return df.unionByName(self._winners(matched).select(*df.columns))

    def _resolve(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        """Return the current rows of these commits. Keys only in the base commit skip ranking."""
        *delta_paths, base_path = paths
        base = spark.read.parquet(base_path)
        if not delta_paths:
            return base.drop(*_INTERNAL_COLUMNS)
        candidates = spark.read.schema(base.schema).parquet(*delta_paths)
        changed_keys = candidates.select(*self.key).distinct()
        if self.precedence:
            candidates = candidates.unionByName(
                base.join(changed_keys, [*self.key], "semi")
            )
        unchanged = base.join(changed_keys, [*self.key], "anti").drop(
            *_INTERNAL_COLUMNS
        )
        return self._winners(candidates).unionByName(unchanged)

    def _winners(self, df: DataFrame) -> DataFrame:
        order = [desc(name) for name in (*self.precedence, _COMMIT_COLUMN)]
        rank = F.rank().over(Window.partitionBy(*self.key).orderBy(*order))
        return (
            df.withColumn("_place", rank)
            .filter("_place = 1")
            .drop("_place", *_INTERNAL_COLUMNS)
        )

    def _merge(self, spark: SparkSession, commits: list[_Commit]) -> None:
        """Compact the delta commits into one, including the base once they reach half its size."""
        paths = [f"{self.path}/{commit.name}" for commit in commits]
        *delta_sizes, base_size = (Folder(spark, path).size() for path in paths)
        num_to_compact = len(commits) - (2 * sum(delta_sizes) < base_size)
        compacted = self._resolve(spark, paths[:num_to_compact]).repartition(
            self._part()
        )
        self._write(compacted, replaces_from=commits[num_to_compact - 1].replaces_from)

    def _part(self) -> Column:
        return pmod(xxhash64(*self.key), lit(_NUM_PARTS))

    def _stored_form(self, df: DataFrame, commit_number: int) -> DataFrame:
        internal_cols = {_COMMIT_COLUMN: lit(commit_number), _PART_COLUMN: self._part()}
        return df.withColumns(internal_cols).sortWithinPartitions(_PART_COLUMN)


def _count_commits(folder: Folder) -> int:
    """Count commits by exponential search over the gapless manifest numbers, avoiding a listing."""
    bound = 1
    while folder.exists(_MANIFEST_PATH_TEMPLATE.format(bound)):
        bound *= 2
    return bisect(
        range(bound),
        False,
        key=lambda n: not folder.exists(_MANIFEST_PATH_TEMPLATE.format(n)),
    )


def _read_manifest(
    folder: Folder, commit_number: int, must_exist: bool = False
) -> list[_Commit]:
    """Return the latest live commits as of the given commit, starting with that commit."""
    name = _MANIFEST_PATH_TEMPLATE.format(commit_number)
    text = folder.read_text(name) if must_exist or folder.exists(name) else "[]"
    return [_Commit(*commit) for commit in json.loads(text)]


def _parse_commit_number(name: str) -> int:
    return int(name.split("/")[1].split(".")[0])
