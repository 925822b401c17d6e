"""Validate clinical extracts, load them into monthly partitions, and quarantine invalid rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    when,
)

from wardbook.functions.columns import any_of
from wardbook.functions.dates import truncate_to_month
from wardbook.jobs import job
from wardbook.operators.joins import union_by_name
from wardbook.period import Period
from wardbook.session import run_concurrently
from wardbook.sources.filed_table import (
    FiledTable,
    partition_by_month,
    get_month_partitions,
)
from wardbook.sources.records import (
    TABLE_DATE_COLUMNS,
    Records,
    get_monthly_table,
    get_table_path,
)
from wardbook.sources.schemas import (
    REQUIRED_COLUMNS,
    TABLE_SCHEMAS,
    SchemaError,
    validate_schema,
)
from wardbook.sources.scratch import materialize, resolve_output_dir

LOADED = "loaded"

_PATIENT_ID_COLUMNS = {
    "visit": "patient_id",
    "encounter": "patient_id",
    "obs": "person_id",
    "clinical_orders": "patient_id",
}

# The column that reports filter each table on. Files are sorted by it.
_TYPE_COLUMNS = {
    "visit": "visit_type",
    "encounter": "encounter_type",
    "obs": "concept_id",
    "clinical_orders": "order_type",
}

# Table-specific, row-level failure conditions, applied in addition to the patient checks.
_TABLE_VALIDATION_RULES = {
    "visit": {"ends_before_start": "date_stopped < date_started"},
    "clinical_orders": {
        "no_target": "order_action = 'DISCONTINUE' AND previous_order_id IS NULL"
    },
}


def validate_extracts(
    spark: SparkSession, data_dir: str, *, scan_facts: bool = True
) -> None:
    """Raise SchemaError if a column is missing, has the wrong type, or is required but contains nulls.

    A column missing from only some files reads as null. Null checks need a scan because Spark does not use Parquet
    statistics for TIMESTAMP_NTZ. If `scan_facts` is False, fact table null checks are deferred to `load_extracts`.
    """

    def validate_table(table: str) -> None:
        df = spark.read.option("mergeSchema", True).parquet(
            get_table_path(data_dir, table)
        )
        validate_schema(table, df.schema)
        if scan_facts or table not in TABLE_DATE_COLUMNS:
            _validate_required_columns(table, df)

    run_concurrently(
        spark, validate_table, [(table,) for table in ("person", *TABLE_DATE_COLUMNS)]
    )


def _has_missing_required(table: str) -> Column:
    return any_of(map(isnull, REQUIRED_COLUMNS[table]))


def _validate_required_columns(table: str, df: DataFrame) -> None:
    if (
        invalid_row := df.select(*REQUIRED_COLUMNS[table])
        .where(_has_missing_required(table))
        .first()
    ):
        null_columns = [
            column for column, value in invalid_row.asDict().items() if value is None
        ]
        raise SchemaError(f"{table}: {', '.join(null_columns)} is missing in some rows")


def quarantine_table(spark: SparkSession, output_dir: str, table: str) -> FiledTable:
    """Return the quarantine table for `table`, which records each row's rejection reason in `outcome`."""
    return FiledTable(
        spark,
        f"{output_dir}/quarantine/{table}",
        f"{TABLE_SCHEMAS[table]}, outcome string",
        partition_by_month(TABLE_DATE_COLUMNS[table]),
    )


def _find_suspect_patients(records: Records, period: Period | None) -> DataFrame:
    """Return patients who are missing from `person` or have a row dated before their birth.

    The result is usually small, so the wide fact tables can be joined to it without a shuffle. It is
    materialized so that Spark knows its size when choosing the join strategy.

    This pass scans every row of the load before any is written, so it also raises on nulls in required columns.
    """
    events = union_by_name(
        records.dated(table, period)
        .withColumn("is_incomplete", _has_missing_required(table))
        .selectExpr(
            f"{_PATIENT_ID_COLUMNS[table]} AS patient",
            f"{date_col} AS at",
            "is_incomplete",
        )
        for table, date_col in TABLE_DATE_COLUMNS.items()
    )
    first_seen = events.groupBy("patient").agg(
        F.min("at").alias("at"), bool_or("is_incomplete").alias("has_nulls")
    )
    persons = records.person.selectExpr(
        "person_id AS patient", "birthdate", "false AS is_unknown"
    )
    patients = first_seen.join(persons, "patient", "left").fillna({"is_unknown": True})
    suspect_patients = materialize(
        patients.where("is_unknown OR at < birthdate OR has_nulls").drop("at")
    )
    if not suspect_patients.where("has_nulls").isEmpty():
        for table in TABLE_DATE_COLUMNS:
            _validate_required_columns(table, records.dated(table, period))
    return suspect_patients.drop("has_nulls")


def _validation_outcome(table: str) -> Column:
    rules = {
        "unknown_patient": "is_unknown",
        "before_birth": f"{TABLE_DATE_COLUMNS[table]} < birthdate",
    } | _TABLE_VALIDATION_RULES.get(table, {})
    return coalesce(
        *[when(expr(condition), reason) for reason, condition in rules.items()],
        lit(LOADED),
    )


def load_extracts(
    records: Records, output_dir: str, period: Period | None = None
) -> None:
    """Write the four fact tables and their quarantine tables, optionally only for the whole months of `period`.

    Rows, including voided ones, are validated individually and written unchanged. Each table is replaced
    atomically, so an interrupted load is safe to rerun.
    """
    spark = records.spark
    months = get_month_partitions(period) if period else None
    suspect_patients = _find_suspect_patients(records, period)

    def load_table(table: str) -> None:
        target = get_monthly_table(spark, output_dir, table)
        quarantine = quarantine_table(spark, output_dir, table)
        joined = records.dated(table, period).join(
            suspect_patients, expr(f"{_PATIENT_ID_COLUMNS[table]} = patient"), "left"
        )
        labeled = joined.withColumn("outcome", _validation_outcome(table))
        # Valid rows are not shuffled. If extracts are in entry order, each task writes only a month or two.
        rejected = target.sift(
            labeled,
            "outcome",
            LOADED,
            months or target.parts(),
            cluster_by=[_TYPE_COLUMNS[table]],
        )
        quarantine.replace(
            rejected, months or quarantine.parts(), cluster_by=[_TYPE_COLUMNS[table]]
        )

    run_concurrently(spark, load_table, [(table,) for table in TABLE_DATE_COLUMNS])


def summarize_load(spark: SparkSession, output_dir: str) -> DataFrame:
    """Count total and non-voided stored rows by source table, month and outcome."""
    table_dfs = []
    for table, date_col in TABLE_DATE_COLUMNS.items():
        loaded = (
            get_monthly_table(spark, output_dir, table)
            .read()
            .withColumn("outcome", lit(LOADED))
        )
        df = loaded.union(quarantine_table(spark, output_dir, table).read())
        table_dfs.append(
            df.select(
                lit(table).alias("source"),
                truncate_to_month(date_col).alias("month"),
                "outcome",
                "voided",
            )
        )
    counts = count("*").alias("row_count"), count_if(~col("voided")).alias("live_count")
    return union_by_name(table_dfs).groupBy("source", "month", "outcome").agg(*counts)


@job
def clinical_extract_load(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    output: str | None = None,
) -> DataFrame:
    """Validate the clinical extracts, load them by month, quarantine invalid rows, and return row counts."""
    # The load null-checks the rows it reads, so a separate scan is only needed when a period excludes some.
    validate_extracts(spark, data_dir, scan_facts=period is not None)
    output_dir = resolve_output_dir(spark, output)
    load_extracts(Records(spark, data_dir), output_dir, period)
    return summarize_load(spark, output_dir)
