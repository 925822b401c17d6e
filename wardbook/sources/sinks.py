"""Write reports as Parquet, CSV or JSON, and read them back losslessly."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, to_json, xxhash64
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from wardbook.functions.columns import quoted, deduplicate_names
from wardbook.sources.files import SUCCESS_MARKER, HadoopPath
from wardbook.sources.scratch import resolve_output_dir

_NESTED_TYPES = (ArrayType, MapType, StructType)
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# Spark's CSV defaults trim whitespace, treat backslashes as escapes and truncate timestamps to milliseconds.
FORMAT_OPTIONS = {
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "header": True,
        "escape": '"',
        "lineSep": "\n",
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": _TIMESTAMP_OPTIONS,
    "parquet": {},
}


def write_rows(
    df: DataFrame, path: str, file_format: str, partition_by: Sequence[str] = ()
) -> StructType:
    """Append `df` to a directory and return the schema as written.

    For CSV, nested columns are serialized as JSON. In a single-column CSV, a null would produce an empty line,
    which readers skip, so it is written as "". For a string column, where "" means the empty string, an
    all-null second column is added instead.
    """
    # A unique attempt id prevents this write from committing task files left by a crashed write.
    options = FORMAT_OPTIONS[file_format] | {
        "mapreduce.job.application.attempt.id": uuid.uuid4().int % (1 << 31)
    }
    if file_format == "csv":
        nested_cols = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, _NESTED_TYPES)
        ]
        df = df.withColumns(
            {name: to_json(name, _TIMESTAMP_OPTIONS) for name in nested_cols}
        )
        stored_types = [
            data_type for name, data_type in df.dtypes if name not in partition_by
        ]
        if stored_types == ["string"]:
            df = df.withColumn(
                deduplicate_names(["_"], taken=df.columns)[0], lit(None).cast("string")
            )
        elif len(stored_types) == 1:
            options["nullValue"] = '""'
    df.write.save(path, file_format, "append", list(partition_by) or None, **options)
    return df.schema


def read_report(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a report with its declared schema. Malformed records raise an error instead of becoming nulls."""
    reader = (
        spark.read.schema(schema)
        .format(file_format)
        .options(**FORMAT_OPTIONS[file_format], mode="FAILFAST")
    )
    if file_format == "csv":
        # Null is written as an empty field and '' as "". Spark reads both as null unless nullValue is overridden.
        null_sentinel = uuid.uuid4().hex
        has_strings = any(isinstance(field.dataType, StringType) for field in schema)
        reader = reader.options(
            nullValue=null_sentinel, emptyValue="" if has_strings else null_sentinel
        )
    return reader.load(path)


def publish(
    report: DataFrame,
    output: str | None = None,
    *,
    order_by: Sequence[str] = (),
    partition_by: Sequence[str] = (),
    file_format: str | None = None,
) -> DataFrame:
    """Write a report to `output` or a scratch directory, and return a DataFrame that reads it back.

    `output` must contain no visible files. The format is Parquet unless `file_format` is given or the directory
    name ends in .csv or .json. With `order_by`, rows are sorted across files in file name order.
    """
    spark = report.sparkSession
    output_dir = resolve_output_dir(spark, output)
    if output:
        _require_empty_dir(HadoopPath(spark, output_dir))
    if order_by:
        # Add a hash tiebreaker to avoid skew: rows with equal sort keys would otherwise all go to one task.
        report = report.orderBy(
            *partition_by, *order_by, xxhash64(*map(quoted, report.columns))
        )
    extension = output_dir.rstrip("/").rpartition(".")[2]
    file_format = file_format or (
        extension if extension in FORMAT_OPTIONS else "parquet"
    )
    stored_df = read_report(
        spark,
        output_dir,
        write_rows(report, output_dir, file_format, partition_by),
        file_format,
    )
    return (
        stored_df
        if stored_df.columns == report.columns
        else stored_df.select(*map(quoted, report.columns))
    )


def _require_empty_dir(path: HadoopPath) -> None:
    """Raise if `path` has visible entries. Hidden files left by a crashed write are ignored, as in Spark."""
    if any(not name.startswith(("_", ".")) for name in path.names()):
        raise FileExistsError(
            f"{path} is not empty; a report needs a folder of its own"
        )


class StagingArea:
    """A hidden directory under `root` where output is staged before being moved to its final location.

    Readers of `root` never see a partially written directory, or old and new versions of one together.
    Replaced directories are kept under `_replaced`.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._root = HadoopPath(spark, root)
        self._name = uuid.uuid4().hex[:12]
        self.folder = self._root / f"_drafts/{self._name}"

    def deliver(self, name: str, destination: str) -> HadoopPath:
        """Replace `destination` with the staged directory `name`, or leave it empty if nothing was staged."""
        target = self._root / destination
        if target.exists():
            target.move_to(self._root / f"_replaced/{self._name}/{destination}")
        if (self.folder / name).exists():
            (self.folder / name).move_to(target)
        return target


class ReportBundle:
    """A directory of related reports. Rerunning after an interruption reuses the completed reports.

    `subject` identifies the bundle's contents. Raises `FileExistsError` if the directory was started for a
    different subject or is already complete.
    """

    def __init__(self, spark: SparkSession, output: str | None, subject: str) -> None:
        self.folder = HadoopPath(spark, resolve_output_dir(spark, output))
        subject_file = self.folder / "_SUBJECT"
        if not subject_file.exists():
            _require_empty_dir(self.folder)
            subject_file.create_text(subject)
        elif self.folder.is_finished() or subject_file.read_text() != subject:
            raise FileExistsError(
                f"{self.folder} already holds: {subject_file.read_text()}"
            )

    def __enter__(self) -> ReportBundle:
        return self

    def __exit__(self, exc_type: type | None, *details: object) -> None:
        if exc_type is None:
            (self.folder / SUCCESS_MARKER).create_text("")

    def publish(
        self, report: DataFrame, name: str, order_by: Sequence[str] = ()
    ) -> DataFrame:
        report_dir = self.folder / name
        if report_dir.is_finished():
            return read_report(report.sparkSession, str(report_dir), report.schema)
        return publish(
            report, str(report_dir), order_by=order_by, file_format="parquet"
        )
