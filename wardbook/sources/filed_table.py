"""A versioned table with crash-safe partition overwrites and merges.

Spark's overwrite mode deletes before it commits, and cannot write to files that it is reading. Instead, a new
version of a partition is written alongside the old one, e.g. `filed_month=2019-03-01/version=7-1f3a9c02`. A
small commit file then records the current versions and the input checkpoint. Until that file exists, readers
and a restarted writer see the previous snapshot. Nothing is deleted. Only one writer at a time is supported.

Tables of partial aggregates also support appends. A partition then has several current versions, which are
merged on read and periodically compacted.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, raise_error, when, year
from pyspark.sql.types import StructType

from wardbook.functions.columns import as_list, quoted
from wardbook.functions.dates import truncate_to_month
from wardbook.operators.joins import union_by_name
from wardbook.period import Period
from wardbook.sources.files import HadoopPath
from wardbook.sources.schemas import SchemaError
from wardbook.sources.sinks import read_report, write_rows

# The partition column name and the expression that computes a row's partition value.
PartitionSpec = tuple[str, Column]

# The last processed position in the input, such as a batch id or a timestamp.
Checkpoint = int | str | dict | None

# A partition with more current versions than this is compacted.
MAX_VERSIONS = 8

_COMMITS_DIR = "_commits"
_REJECTED_DIR = "_rejected"

# Spark's placeholder for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class MergeSpec(NamedTuple):
    """Rules for merging rows with the same `keys`: one SQL aggregate per non-key column.

    The aggregates must be commutative and associative, since they are reapplied to their own results.
    """

    keys: Sequence[str]
    aggregates: Mapping[str, str]

    def apply(self, rows: DataFrame) -> DataFrame:
        agg_exprs = [
            expr(aggregate).alias(column)
            for column, aggregate in self.aggregates.items()
        ]
        return (
            rows.groupBy(*self.keys).agg(*agg_exprs).select(*rows.columns)
            if agg_exprs
            else rows.distinct()
        )


def partition_by_year(date_column: str) -> PartitionSpec:
    return "filed_year", year(quoted(date_column))


def partition_by_month(date_column: str) -> PartitionSpec:
    return "filed_month", truncate_to_month(quoted(date_column))


def get_month_partitions(period: Period) -> list[str]:
    """Return a period's monthly partitions. Reject partial months, as overwriting one would lose data."""
    months = period.months()
    if not all(month.is_calendar_month for month in months):
        raise ValueError(f"{period.start} to {period.end} is not a run of whole months")
    return [str(month.start) for month in months]


def partition_by_id_range(
    key: str, width: int = 1 << 22, num_partitions: int = 4096
) -> PartitionSpec:
    """Partition by id range. Ids increase over time, so a batch of recent changes touches few partitions."""
    return "id_range", expr(f"pmod({key} div {width}, {num_partitions})")


def is_partitioned_table(spark: SparkSession, folder: str) -> bool:
    return HadoopPath(spark, f"{folder}/{_COMMITS_DIR}").exists()


def _get_commit_path(table_dir: HadoopPath, commit_id: int) -> HadoopPath:
    return table_dir / f"{_COMMITS_DIR}/{commit_id:012d}.json"


def _read_latest_commit(table_dir: HadoopPath, known_id: int) -> dict | None:
    """Return the latest commit if it is newer than `known_id`, otherwise None.

    Uses exponential search because a stream produces too many commit files to list.
    """
    step = 1
    while _get_commit_path(table_dir, known_id + step).exists():
        step *= 2
    candidates = range(known_id + 1, known_id + step)
    num_new = bisect_left(
        candidates,
        True,
        key=lambda commit_id: not _get_commit_path(table_dir, commit_id).exists(),
    )
    return (
        json.loads(_get_commit_path(table_dir, known_id + num_new).read_text())
        if num_new
        else None
    )


class FiledTable:
    """A versioned, partitioned table stored in `folder`.

    The `partition_spec` expression must be a low-cardinality, non-null function of the row's key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        partition_spec: PartitionSpec,
        combining: MergeSpec | None = None,
    ) -> None:
        self._spark = spark
        self._folder = HadoopPath(spark, folder)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._part_name, self._part = partition_spec
        self._combining = combining
        self._commit = {"number": 0, "progress": None, "versions": {}}

    @classmethod
    def for_reading(cls, spark: SparkSession, folder: str) -> FiledTable:
        """Open an existing table as read-only, using the schema from its latest commit."""
        commit = _read_latest_commit(HadoopPath(spark, folder), 0)
        if not commit:
            raise FileNotFoundError(f"{folder} is not a filed table")
        partition_spec = commit["filed_by"], raise_error(
            "the table was opened for reading"
        ).cast("string")
        merge_spec = commit.get("combining") and MergeSpec(*commit["combining"])
        return cls(
            spark,
            folder,
            StructType.fromJson(commit["schema"]),
            partition_spec,
            merge_spec,
        )

    @property
    def progress(self) -> Checkpoint:
        return self._last_commit()["progress"]

    def parts(self) -> list[str]:
        return list(self._versions())

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the current data directories of the table or the given partitions."""
        return self._folders_of(self._versions(partitions))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later commits do not affect the result."""
        return self._read(self._versions(partitions))

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] = (),
        progress: Checkpoint = None,
        *,
        rebalance: bool = True,
        cluster_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the listed partitions with `rows`, along with any other partition present in `rows`.

        Rebalancing coalesces a small partition into one file and splits a large one across tasks. It requires
        a shuffle, so disable it for rows already ordered by partition. `cluster_by` sorts each file, so that
        a filter on those columns can skip most of its pages.
        """
        retained = {
            part: versions
            for part, versions in self._versions().items()
            if part not in partitions
        }
        self._switch_to(retained | self._write(rows, rebalance, cluster_by), progress)

    def sift(
        self,
        rows: DataFrame,
        status_col: str,
        valid_status: str,
        partitions: Collection[str],
        cluster_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite partitions with the valid rows, and return the rejected rows with their status.

        Behaves like `replace` without rebalancing for rows whose `status_col` equals `valid_status`.
        The input is computed once: the same write puts rejected rows into one directory per status, which is
        then hidden and read back. Statuses must be a small set of plain, path-safe words.
        """
        retained = {
            part: versions
            for part, versions in self._versions().items()
            if part not in partitions
        }
        version = self._new_version()
        is_valid = col(status_col) == valid_status
        output_df = rows.select(
            *map(quoted, self._schema.names),
            when(is_valid, self._part).alias(self._part_name),
            when(is_valid, version)
            .otherwise(concat(lit(f"{version}-"), status_col))
            .alias("version"),
        )
        self._write_filed(output_df, cluster_by)

        null_partition_dir = self._folder / f"{self._part_name}={_NULL_PARTITION}"
        rejected_dir = self._folder / f"{_REJECTED_DIR}/{version}"
        if null_partition_dir.exists():
            null_partition_dir.move_to(rejected_dir)
        self._switch_to(retained | self._parts_of(version), None)
        rejected_dfs = [
            read_report(self._spark, path, self._schema).withColumn(
                status_col, lit(path.split(f"{version}-")[-1])
            )
            for path in rejected_dir.matching(f"version={version}-*")
        ]
        return (
            union_by_name(rejected_dfs)
            if rejected_dfs
            else rows.select(*map(quoted, self._schema.names), status_col).limit(0)
        )

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        progress: Checkpoint = None,
    ) -> None:
        """Rewrite affected partitions with `merge_fn(existing rows, changes)`. Intended for small partitions."""
        if not self.parts():
            self.replace(merge_fn(self.read(), changes), progress=progress)
            return
        changes = changes.persist()
        try:
            partitions = [
                part
                for (part,) in changes.select(self._part.cast("string"))
                .distinct()
                .collect()
            ]
            self.replace(merge_fn(self.read(partitions), changes), partitions, progress)
        finally:
            changes.unpersist()

    def add(self, rows: DataFrame, progress: Checkpoint = None) -> None:
        """Append partial aggregates, then compact if needed. The append's cost depends only on the new rows."""
        current = self._versions()
        written = self._write(self._combining.apply(rows), True, self._combining.keys)
        self._switch_to(
            current
            | {part: current.get(part, []) + new for part, new in written.items()},
            progress,
        )
        self._compact()

    def superseded(self) -> list[str]:
        """Return unreferenced directories for a retention job. Call only when no write is in progress."""
        current = self._versions()
        stored = self._stored_versions("*")
        stale = [
            self._folder_of(part, version)
            for part, version in stored
            if version not in current.get(part, ())
        ]
        return stale + self._folder.matching(f"{_REJECTED_DIR}/*")

    def _compact(self) -> None:
        """Run size-tiered compaction on partitions with more than `MAX_VERSIONS` versions.

        Merging starts at the oldest version that is no larger than all later ones combined, and always covers
        the latest two. A large version is thus rewritten only once about as much newer data has accumulated.
        """
        current, to_compact = self._versions(), {}
        for part, versions in current.items():
            if len(versions) > MAX_VERSIONS:
                sizes = [
                    HadoopPath(self._spark, self._folder_of(part, version)).size()
                    for version in versions
                ]
                start_indices = (
                    i
                    for i, size in enumerate(sizes[:-2])
                    if size <= sum(sizes[i + 1 :])
                )
                to_compact[part] = versions[next(start_indices, -2) :]
        if to_compact:
            written = self._write(self._read(to_compact), True, self._combining.keys)
            compacted = {
                part: current[part][: -len(to_compact[part])] + written[part]
                for part in to_compact
            }
            self._switch_to(current | compacted, self.progress)

    def _versions(
        self, partitions: Collection[str] | None = None
    ) -> dict[str, list[str]]:
        versions = self._last_commit()["versions"]
        return {
            part: as_list(versions[part])
            for part in versions
            if partitions is None or part in partitions
        }

    def _folder_of(self, partition: str, version: str) -> str:
        return f"{self._folder}/{self._part_name}={partition}/version={version}"

    def _folders_of(self, versions: Mapping[str, list[str]]) -> list[str]:
        return [
            self._folder_of(part, version)
            for part, version_ids in sorted(versions.items())
            for version in version_ids
        ]

    def _read(self, versions: Mapping[str, list[str]]) -> DataFrame:
        paths = self._folders_of(versions)
        if not paths:
            return self._spark.createDataFrame([], self._schema).limit(0)
        df = read_report(self._spark, paths, self._schema)
        return self._combining.apply(df) if len(paths) > len(versions) else df

    def _write(
        self, rows: DataFrame, rebalance: bool, cluster_by: Sequence[str]
    ) -> dict[str, list[str]]:
        """Write a new, uncommitted version and return it keyed by each non-empty partition."""
        version = self._new_version()
        output_df = rows.select(
            *map(quoted, self._schema.names), self._part.alias(self._part_name)
        )
        if rebalance:
            output_df = output_df.hint("rebalance", self._part_name)
        self._write_filed(output_df.withColumn("version", lit(version)), cluster_by)
        return self._parts_of(version)

    def _write_filed(self, df: DataFrame, cluster_by: Sequence[str]) -> None:
        partition_cols = [self._part_name, "version"]
        write_rows(
            df.sortWithinPartitions(*partition_cols, *cluster_by),
            str(self._folder),
            "parquet",
            partition_cols,
        )

    def _new_version(self) -> str:
        return f"{self._commit['number'] + 1}-{uuid.uuid4().hex[:8]}"

    def _parts_of(self, version: str) -> dict[str, list[str]]:
        return {part: [version] for part, _ in self._stored_versions(version)}

    def _switch_to(
        self, versions: Mapping[str, list[str]], progress: Checkpoint
    ) -> None:
        commit = {
            "number": self._commit["number"] + 1,
            "progress": progress,
            "schema": self._schema.jsonValue(),
            "filed_by": self._part_name,
            "combining": self._combining,
            "versions": versions,
        }
        _get_commit_path(self._folder, commit["number"]).create_text(json.dumps(commit))
        self._commit = commit

    def _stored_versions(self, pattern: str) -> list[tuple[str, str]]:
        paths = self._folder.matching(f"{self._part_name}=*/version={pattern}")
        return [
            tuple(segment.partition("=")[2] for segment in path.split("/")[-2:])
            for path in paths
        ]

    def _last_commit(self) -> dict:
        if commit := _read_latest_commit(self._folder, self._commit["number"]):
            stored_schema = StructType.fromJson(commit["schema"]).simpleString()
            if stored_schema != self._schema.simpleString():
                raise SchemaError(
                    f"{self._folder} holds a table with other columns: {stored_schema}"
                )
            self._commit = commit
        return self._commit
