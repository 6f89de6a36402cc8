"""Output tables with atomic commits.

Plain Parquet can neither overwrite a table that the same job reads nor hide a partial write.
Each write therefore goes to its own directory and is committed by creating an empty marker file::

    hubs/table_version=00000001-5f0c2a9e/part-....parquet
    hubs/_published/00000001-5f0c2a9e.january.append

Readers only see committed versions. A write may have a *label* (``january`` above) as an idempotency
key: each label is committed at most once, which makes jobs and streams restartable. Files are never
renamed or deleted, and a table supports only one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import StructType

from vaultwright.functions.sql import quoted
from vaultwright.operators.joins import join_null_safe, prefilter_by_batch_keys
from vaultwright.sources import files
from vaultwright.sources.clustering import (
    BUCKET_COLUMN,
    BucketRanges,
    cluster_by_key,
    build_bucket_filter,
)
from vaultwright.sources.inputs import empty_table

DELETED_COLUMN = "is_deleted"
_VERSION_COLUMN = "table_version"
# Snappy, the default codec, cannot compress hexadecimal hashes at all.
_WRITE_OPTIONS = {"parquet": {"compression": "zstd"}}

InspectionCallback = Callable[[DataFrame], object]


class _Commit(NamedTuple):
    version: str
    kind: str
    label: str
    supersedes: int = 0
    tier: int = 0


@dataclass(frozen=True)
class StoredTable:
    """A table that supports atomic overwrites and appends.

    With a ``schema`` (DDL), it stores exactly those columns and reads as empty until the first write.
    ``cluster_by`` clusters the files for lookups by that key. ``compact_after`` enables tiered compaction:
    when a tier has more than that many commits, they are merged into one commit in the next tier. Write
    amplification is therefore logarithmic, and most of the table is rarely rewritten.
    """

    spark: SparkSession
    path: str
    schema: str | None = None
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    compact_after: int | None = None
    cluster_by: Sequence[str] = ()

    def exists(self) -> bool:
        return bool(self._writes())

    def folders(self) -> list[str]:
        """Return the directories in the current snapshot. Other versions are historical and may be expired."""
        return [self._folder(commit) for commit in self._current()]

    def read(self, matching: DataFrame | None = None, least_keys: int = 0) -> DataFrame:
        """Read all rows or, given ``matching``, a superset of the rows whose ``cluster_by`` key occurs in it.

        ``least_keys`` is a lower bound on the distinct keys in ``matching``; a large value can save a scan of it.
        """
        active_commits = self._current()
        if not active_commits:
            if self.schema is None:
                raise FileNotFoundError(f"no table has been published at {self.path}")
            return empty_table(self.spark, self.schema)
        bucket_filter = (
            None
            if matching is None
            else build_bucket_filter(matching, self.cluster_by, least_keys)
        )
        if bucket_filter is None:
            return self._declared(self._rows(active_commits, lit(True)))
        return prefilter_by_batch_keys(
            self._declared(self._rows(active_commits, bucket_filter)),
            matching,
            self.cluster_by,
        )

    def _rows(self, commits: Sequence[_Commit], predicate: Column) -> DataFrame:
        if any(commit.kind == "upsert" for commit in commits):
            raise TypeError(f"{self.path} holds upserts; read it as a KeyedTable")
        return self._scan(commits, self.schema, predicate).drop(_VERSION_COLUMN)

    def replace(
        self,
        df: DataFrame,
        label: str = "",
        pre_commit_hook: InspectionCallback | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows as stored.

        ``pre_commit_hook`` receives the written rows before the commit. If it raises, the table is unchanged.
        """
        return self._publish(self._declared(df), "replace", label, pre_commit_hook)

    def append(
        self,
        df: DataFrame,
        label: str = "",
        computed: Mapping[str, Column] | None = None,
        ranges: BucketRanges | None = None,
    ) -> DataFrame:
        """Append ``df`` and return the rows stored by this commit, or by an earlier one with the same label.

        The ``computed`` columns are added after repartitioning, which keeps hashes out of the shuffle.
        With suitable ``ranges``, a clustered table evaluates ``df`` once and sorts it in tasks of bounded size.
        """
        input_df = df if computed else self._declared(df)
        appended_df = self._publish(
            input_df, "append", label, computed=computed, ranges=ranges
        )
        self._compact_if_due()
        return appended_df

    def compact(self) -> None:
        """Rewrite the table into one directory, so that readers open fewer files."""
        self.replace(self.read())

    def _compact_if_due(self) -> None:
        while self.compact_after:
            active_commits = self._current()
            tier_commits = [
                commit
                for commit in active_commits
                if commit.kind != "replace" and commit.tier == active_commits[-1].tier
            ]
            if len(tier_commits) <= self.compact_after:
                return
            commits_to_merge = active_commits[-len(tier_commits) :]
            self._publish(
                self._merged(commits_to_merge),
                commits_to_merge[-1].kind,
                "",
                supersedes=len(commits_to_merge),
            )

    def _merged(self, commits: Sequence[_Commit]) -> DataFrame:
        return self._rows(commits, lit(True))

    def _declared(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        if self.schema is None:
            return df
        return df.select(*StructType.fromDDL(self.schema).fieldNames(), *extra_cols)

    def _publish(
        self,
        df: DataFrame,
        kind: str,
        label: str,
        pre_commit_hook: InspectionCallback | None = None,
        supersedes: int = 0,
        computed: Mapping[str, Column] | None = None,
        ranges: BucketRanges | None = None,
    ) -> DataFrame:
        projected_df = self._declared(df.withColumns(computed)) if computed else df

        def read_commit(commit: _Commit) -> DataFrame:
            return self._scan([commit], projected_df.schema, lit(True)).selectExpr(
                *map(quoted, projected_df.columns)
            )

        commits = self._writes()
        for existing_commit in commits:
            if label and existing_commit.label == label:
                return read_commit(existing_commit)

        commit = _Commit(f"{len(commits) + 1:08d}-{uuid.uuid4().hex[:8]}", kind, label)
        output_df = (
            cluster_by_key(df, self.cluster_by, self.partition_by, computed, ranges)
            if self.cluster_by
            else df
        )
        if computed:
            output_df = self._declared(
                output_df.withColumns(computed),
                *([BUCKET_COLUMN] if self.cluster_by else []),
            )
        writer = output_df.write.format(self.file_format).options(
            **_WRITE_OPTIONS.get(self.file_format, {})
        )
        writer.partitionBy(*self.partition_by).save(self._folder(commit))
        written_df = read_commit(commit)
        if pre_commit_hook:
            pre_commit_hook(written_df)
        action = f"{kind}-{supersedes}" if supersedes else kind
        files.touch(
            self.spark,
            f"{self.path}/_published/{commit.version}.{quote(label, safe='')}.{action}",
        )
        return written_df

    def _writes(self) -> list[_Commit]:
        commits = []
        for marker in files.list_names(self.spark, f"{self.path}/_published"):
            version, *label_parts, action = marker.split(".")
            kind, _, supersedes = action.partition("-")
            commits.append(
                _Commit(
                    version, kind, unquote(".".join(label_parts)), int(supersedes or 0)
                )
            )
        return commits

    def _current(self) -> list[_Commit]:
        active_commits: list[_Commit] = []
        for commit in self._writes():
            if commit.supersedes:
                active_commits[-commit.supersedes :] = [
                    commit._replace(tier=active_commits[-1].tier + 1)
                ]
            elif commit.kind == "replace":
                active_commits = [commit]
            else:
                active_commits.append(commit)
        return active_commits

    def _folder(self, commit: _Commit) -> str:
        return f"{self.path}/{_VERSION_COLUMN}={commit.version}"

    def _scan(
        self,
        commits: Sequence[_Commit],
        schema: StructType | str | None,
        predicate: Column,
    ) -> DataFrame:
        if schema and self.cluster_by:
            fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            schema = StructType(list(fields)).add(BUCKET_COLUMN, "integer")
        paths = [self._folder(commit) for commit in commits]
        df = self.spark.read.load(paths, self.file_format, schema, basePath=self.path)
        return df.where(predicate).drop(BUCKET_COLUMN)


@dataclass(frozen=True)
class KeyedTable(StoredTable):
    """A merge-on-read table with one row per ``key`` (null-safe equality) that supports upserts and deletes.

    An upsert writes only the incoming rows, and readers keep the latest row for each key. Compaction
    is enabled by default to limit the number of commits that readers have to merge.
    """

    key: Sequence[str] = field(kw_only=True)
    compact_after: int | None = 16

    def _rows(self, commits: Sequence[_Commit], predicate: Column) -> DataFrame:
        base_df = super()._rows(commits[:1], predicate)
        if len(commits) == 1:
            return base_df
        changes_df = self._changes(commits[1:], predicate)
        unchanged_df = join_null_safe(
            base_df, changes_df.select(*self.key), self.key, "left_anti"
        )
        return unchanged_df.unionByName(
            self._newest(changes_df).where(f"NOT {DELETED_COLUMN}").drop(DELETED_COLUMN)
        )

    def _merged(self, commits: Sequence[_Commit]) -> DataFrame:
        return self._newest(self._changes(commits, lit(True)))

    def _changes(self, commits: Sequence[_Commit], predicate: Column) -> DataFrame:
        return self._scan(
            commits,
            self.schema and f"{self.schema}, {DELETED_COLUMN} boolean",
            predicate,
        )

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc(_VERSION_COLUMN))
        )
        return (
            changes_df.withColumn(_VERSION_COLUMN, version_rank)
            .where(f"{_VERSION_COLUMN} = 1")
            .drop(_VERSION_COLUMN)
        )

    def upsert(self, df: DataFrame, label: str = "") -> None:
        """Upsert one row per key, deleting keys where the optional ``is_deleted`` column is true."""
        if DELETED_COLUMN not in df.columns:
            df = df.withColumn(DELETED_COLUMN, lit(False))
        if self.exists():
            self._publish(self._declared(df, DELETED_COLUMN), "upsert", label)
            self._compact_if_due()
        else:
            self.replace(df.where(f"NOT {DELETED_COLUMN}").drop(DELETED_COLUMN), label)

    def append(
        self,
        df: DataFrame,
        label: str = "",
        computed: Mapping[str, Column] | None = None,
        ranges: BucketRanges | None = None,
    ) -> DataFrame:
        raise TypeError("a keyed table takes upserts, not appends")
