"""Read and write the weight-for-age CSV that clinics exchange (age in months, weights in kilograms)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardbook.sources.schemas import SchemaError
from wardbook.sources.sinks import publish

PERCENTILES = {"p3": 0.03, "p15": 0.15, "p50": 0.5, "p85": 0.85, "p97": 0.97}

_COLUMNS = ("gender", "age", *PERCENTILES)
_HEADERS = ("Gender", "Age", "3rd", "15th", "50th", "85th", "97th")


def read_growth_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a growth table from CSV. Raise `SchemaError` on missing or non-numeric values, or conflicting rows."""
    schema = ", ".join(
        [f"{_HEADERS[0]} string", *[f"`{header}` double" for header in _HEADERS[1:]]]
    )
    df = spark.read.csv(
        str(path), schema=schema, header=True, enforceSchema=False
    ).toDF(*_COLUMNS)
    # Non-numeric values are read as null. The comparison also rejects NaN and infinity.
    finite_checks = [
        f"coalesce(abs({column}) < double('infinity'), false)"
        for column in _COLUMNS[1:]
    ]
    if invalid_row := df.where(
        f"gender IS NULL OR NOT ({' AND '.join(finite_checks)})"
    ).first():
        raise SchemaError(
            f"{path} has a missing or non-numeric cell: {invalid_row.asDict()}"
        )
    if (
        duplicate_key := df.distinct()
        .groupBy("gender", "age")
        .count()
        .where("count > 1")
        .first()
    ):
        raise SchemaError(
            f"{path} has different rows for {duplicate_key.gender} at age {duplicate_key.age}"
        )
    return df


def write_growth_file(df: DataFrame, output: str | None) -> None:
    """Write a growth table to a directory as a single CSV file. It has only a few dozen rows per sex."""
    output_df = df.select(
        *[col(column).alias(header) for column, header in zip(_COLUMNS, _HEADERS)]
    )
    publish(
        output_df.repartition(1).sortWithinPartitions(*_HEADERS[:2]),
        output,
        file_format="csv",
    )
