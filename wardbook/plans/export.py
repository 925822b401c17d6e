"""Export a report to CSV, JSON and Parquet, partitioned by month, preserving free text exactly."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, length, lit, zeroifnull
from pyspark.sql.types import StructField, StructType

from wardbook.clinical.observations import observations
from wardbook.defaults import REPORTING_YEAR
from wardbook.functions.dates import truncate_to_month
from wardbook.jobs import job
from wardbook.operators.joins import union_by_name
from wardbook.period import Period
from wardbook.session import run_concurrently
from wardbook.sources.filed_table import get_month_partitions
from wardbook.sources.files import HadoopPath
from wardbook.sources.records import Records
from wardbook.sources.scratch import resolve_output_dir
from wardbook.sources.sinks import StagingArea, read_report, write_rows

NOTE_QUESTIONS = ("Consultation Note", "Discharge Summary")
NOTE_HEADINGS = {
    "obs_id": "Observation",
    "person_id": "Patient",
    "obs_datetime": "Recorded At",
    "value_text": "Note",
}

_MONTH_PARTITION_COLUMN = "filed_month"


class MonthlyExport:
    """A report export in one file format, partitioned by the month of `dated_by`. CSV headers use display names.

    Each partition directory contains exactly its current rows, so any tool can read the export as plain files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        dated_by: str,
        file_format: str,
        display_names: Mapping[str, str] | None = None,
    ) -> None:
        aliases = (display_names or {}) if file_format == "csv" else {}
        self._stored = StructType(
            [
                StructField(aliases.get(col.name, col.name), col.dataType)
                for col in schema
            ]
        )
        self._spark = spark
        self._folder = HadoopPath(spark, folder)
        self._file_format = file_format
        self._columns = schema.names
        self._dated_by = dated_by

    def save(self, report: DataFrame, period: Period) -> None:
        """Overwrite the period's whole-month partitions with the report's rows. Safe to retry if interrupted."""
        partition_dirs = _month_partition_dirs(period)
        staging = StagingArea(self._spark, str(self._folder))
        df = report.where(period.covers(self._dated_by)).select(
            *self._columns, truncate_to_month(self._dated_by)
        )
        output_df = df.toDF(*self._stored.names, _MONTH_PARTITION_COLUMN).hint(
            "rebalance", _MONTH_PARTITION_COLUMN
        )
        write_rows(
            output_df, str(staging.folder), self._file_format, [_MONTH_PARTITION_COLUMN]
        )
        for partition_dir in partition_dirs:
            staging.deliver(partition_dir, partition_dir)

    def read(self, period: Period | None = None) -> DataFrame:
        """Read the export with its original column names, optionally limited to a period of whole months."""
        patterns = (
            _month_partition_dirs(period)
            if period
            else [f"{_MONTH_PARTITION_COLUMN}=*"]
        )
        partition_paths = self._folder.matching(f"{{{','.join(patterns)}}}")
        if not partition_paths:
            return (
                self._spark.createDataFrame([], self._stored)
                .limit(0)
                .toDF(*self._columns)
            )
        return read_report(
            self._spark, partition_paths, self._stored, self._file_format
        ).toDF(*self._columns)


def _month_partition_dirs(period: Period) -> list[str]:
    return [
        f"{_MONTH_PARTITION_COLUMN}={month}" for month in get_month_partitions(period)
    ]


def _compute_note_stats(notes_df: DataFrame) -> DataFrame:
    """Compute note statistics per file format and month. Differences between formats indicate corrupted notes."""
    note = F.col("value_text")
    return notes_df.groupBy(
        "file_format", truncate_to_month("obs_datetime").alias("month")
    ).agg(
        count("*").alias("row_count"),
        count_if(note.isNull()).alias("null_notes"),
        count_if(note == "").alias("empty_notes"),
        zeroifnull(F.sum(length(note))).alias("note_chars"),
        F.min("obs_datetime").alias("first_at"),
        F.max("obs_datetime").alias("last_at"),
    )


@job
def report_export(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    questions: Sequence[str] = NOTE_QUESTIONS,
) -> DataFrame:
    """Export whole months of clinical notes to Parquet, CSV and JSON, and return statistics on the data read back."""
    notes_df = observations(Records(spark, data_dir), questions, period).select(
        *NOTE_HEADINGS
    )
    output_dir = resolve_output_dir(spark, output)
    exports = {
        fmt: MonthlyExport(
            spark,
            f"{output_dir}/{fmt}",
            notes_df.schema,
            "obs_datetime",
            fmt,
            NOTE_HEADINGS,
        )
        for fmt in ("parquet", "csv", "json")
    }
    # Scan the observation table only once by deriving the text formats from the much smaller Parquet export.
    exports["parquet"].save(notes_df, period)
    parquet_df = exports["parquet"].read(period)
    run_concurrently(
        spark,
        MonthlyExport.save,
        [(exports[fmt], parquet_df, period) for fmt in ("csv", "json")],
    )
    return _compute_note_stats(
        union_by_name(
            export.read(period).withColumn("file_format", lit(fmt))
            for fmt, export in exports.items()
        )
    )
