"""A single entry point to the hospital's tables, passed to every report."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from wardbook.period import Period
from wardbook.sources.dictionary import ConceptDictionary
from wardbook.sources.filed_table import (
    FiledTable,
    partition_by_month,
    is_partitioned_table,
)
from wardbook.sources.files import HadoopPath
from wardbook.sources.schemas import TABLE_SCHEMAS

# The date column of each fact table, used to partition it by month on load.
TABLE_DATE_COLUMNS = {
    "visit": "date_started",
    "encounter": "encounter_datetime",
    "obs": "obs_datetime",
    "clinical_orders": "date_created",
}

# An optional JSON file alongside the tables that maps concept names used in reports to site-specific names.
VOCABULARY_FILE = "vocabulary.json"

BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024


def get_table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def get_monthly_table(spark: SparkSession, data_dir: str, table: str) -> FiledTable:
    """Return a fact table in the month-partitioned layout that the loader writes."""
    return FiledTable(
        spark,
        f"{data_dir}/{table}",
        TABLE_SCHEMAS[table],
        partition_by_month(TABLE_DATE_COLUMNS[table]),
    )


class Records:
    """The tables under `data_dir`, each a `<table>.parquet` file or directory, or a `FiledTable`.

    Tables are exposed as attributes, e.g. `records.visit`, and opened lazily with their declared schemas.
    Given several directories, a table is read from the first one that contains it. `tables` supplies
    DataFrames in place of files, for example from a metastore.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | list[str] | None = None,
        tables: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self._folders = (
            data_dir if isinstance(data_dir, list) else [data_dir] if data_dir else []
        )
        self._tables = dict(tables or {})
        self._monthly: dict[str, FiledTable] = {}
        self._is_small = dict.fromkeys(self._tables, False)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            data_dir = self._folder_of(name)
            if name in TABLE_DATE_COLUMNS and is_partitioned_table(
                self.spark, f"{data_dir}/{name}"
            ):
                self._monthly[name] = get_monthly_table(self.spark, data_dir, name)
                self._tables[name] = self._monthly[name].read()
            else:
                self._tables[name] = self.spark.read.schema(
                    TABLE_SCHEMAS[name]
                ).parquet(get_table_path(data_dir, name))
        return self._tables[name]

    def _folder_of(self, name: str) -> str:
        for data_dir in self._folders:
            is_plain_table = HadoopPath(
                self.spark, get_table_path(data_dir, name)
            ).exists()
            if is_plain_table or is_partitioned_table(self.spark, f"{data_dir}/{name}"):
                return data_dir
        raise FileNotFoundError(
            f"there is no {name} table in {list(map(str, self._folders))}"
        )

    def dated(self, name: str, period: Period | None) -> DataFrame:
        """Return a fact table's rows in `period` (all rows if None), pruning monthly partitions where possible."""
        df = self.table(name)
        if period is None:
            return df
        if name in self._monthly:
            df = self._monthly[name].read(
                {str(month.start.replace(day=1)) for month in period.months()}
            )
        return df.where(period.covers(TABLE_DATE_COLUMNS[name]))

    def broadcast_if_small(self, df: DataFrame, table: str) -> DataFrame:
        """Add a broadcast hint to `df` if its source lookup table is at most `BROADCAST_LIMIT_BYTES` on disk.

        Above the limit, or when the size is unknown, the join strategy is left to Spark.
        """
        if table not in self._is_small:
            size = HadoopPath(
                self.spark, get_table_path(self._folder_of(table), table)
            ).size()
            self._is_small[table] = size <= BROADCAST_LIMIT_BYTES
        return broadcast(df) if self._is_small[table] else df

    @cached_property
    def dictionary(self) -> ConceptDictionary:
        files = [
            HadoopPath(self.spark, f"{data_dir}/{VOCABULARY_FILE}")
            for data_dir in self._folders
        ]
        vocabulary = next(
            (json.loads(file.read_text()) for file in files if file.exists()), {}
        )
        return ConceptDictionary(
            self.concept, lambda df: self.broadcast_if_small(df, "concept"), vocabulary
        )


# A report function with all its options bound.
Report = Callable[[Records, Period], DataFrame]
