"""Write every report in a catalog for one period and profile the output columns."""

from __future__ import annotations

from datetime import date
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, stack, to_json
from pyspark.sql.types import AtomicType, DoubleType, StructField

from wardbook.defaults import REPORTING_YEAR, TODAY
from wardbook.functions.columns import quoted
from wardbook.jobs import job
from wardbook.operators.joins import union_by_name
from wardbook.period import Period
from wardbook.plans.catalog import report_folder_name, read_catalog
from wardbook.plans.options import CatalogError
from wardbook.plans.report_types import ReportPlan
from wardbook.session import run_concurrently
from wardbook.sources.records import Records
from wardbook.sources.sinks import FORMAT_OPTIONS, ReportBundle

STANDARD_CATALOG = (
    f"file://{Path(__file__).resolve().with_name('standard_catalog.json')}"
)


def _to_canonical_string(field: StructField) -> Column:
    """Convert values to strings that are equal exactly when the values are. Adding zero normalizes -0.0 to 0.0."""
    value = col(quoted(field.name))
    if not isinstance(field.dataType, AtomicType):
        return to_json(value, FORMAT_OPTIONS["json"])
    return (value + 0.0 if isinstance(field.dataType, DoubleType) else value).cast(
        "string"
    )


def profile_columns(reports: dict[str, DataFrame]) -> DataFrame:
    """Compute row, null and distinct counts for each report column by aggregating all unpivoted values together."""
    unpivoted_dfs = []
    for name, df in reports.items():
        stack_args = [
            arg
            for field in df.schema
            for arg in (lit(field.name), _to_canonical_string(field))
        ]
        long_df = df.select(
            stack(lit(len(df.columns)), *stack_args).alias("column_name", "value"),
            lit(1),
        )
        # Add a zero-count row per column so that empty reports still appear in the profile.
        seed_df = df.sparkSession.range(0, 1, 1, 1).select(
            explode(lit(df.columns)), lit(None), lit(0)
        )
        unpivoted_dfs.append(
            long_df.union(seed_df)
            .toDF("column_name", "value", "cells")
            .withColumn("report", lit(name))
        )
    counts_df = (
        union_by_name(unpivoted_dfs)
        .groupBy("report", "column_name", "value")
        .agg(F.sum("cells").alias("cells"))
    )
    return counts_df.groupBy("report", "column_name").agg(
        F.sum("cells").alias("row_count"),
        expr("sum(cells) FILTER (WHERE value IS NULL) AS null_count"),
        count("value").alias("distinct_count"),
    )


@job
def catalog_report_run(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    catalog: str = STANDARD_CATALOG,
    today: date = TODAY,
) -> DataFrame:
    """Write each catalog report to its own directory and return a column profile of the written data.

    Unlike the report queue, this job is all-or-nothing: it fails before running any report if an entry is invalid.
    """
    records = Records(spark, data_dir)
    entries = read_catalog(spark, catalog, today)
    if entries.faults or not entries.plans:
        raise CatalogError(
            f"{catalog} cannot be run: {entries.faults or 'it has no entries'}"
        )

    with ReportBundle(
        spark, output, f"{catalog} over {data_dir} for {period} on {today}"
    ) as bundle:

        def publish_report(name: str, plan: ReportPlan) -> DataFrame:
            return bundle.publish(
                plan.report(records, period), report_folder_name(name), plan.order_by
            )

        published_dfs = run_concurrently(
            spark, publish_report, list(entries.plans.items())
        )
    return profile_columns(dict(zip(entries.plans, published_dfs)))
