"""Streaming upserts of the latest laboratory results and laboratory order statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardbook.clinical.labs import HAS_VALUE
from wardbook.clinical.orders import IS_CANCELLATION, LAB_ORDER
from wardbook.jobs import job
from wardbook.operators.joins import union_by_name
from wardbook.sources.filed_table import MergeSpec, FiledTable, partition_by_id_range
from wardbook.sources.scratch import resolve_output_dir
from wardbook.streaming.arrivals import read_table_stream, run_stream

_RESULT_COLUMNS = (
    "order_id",
    "patient_id",
    "concept_id",
    "value",
    "abnormal",
    "lastupdated",
)
_LATEST_RESULT_MERGE_SPEC = MergeSpec(
    ["result_id"],
    {name: f"max_by({name}, lastupdated)" for name in _RESULT_COLUMNS}
    | {"first_saved": "min(first_saved)"},
)

_STATUS_EXPR = "if(min(first_result_at) IS NOT NULL, 'resulted', if(min(cancelled), 'cancelled', 'pending'))"
_ORDER_COLUMNS = ("patient_id", "ordered_at", "cancelled", "first_result_at")
_ORDER_STATUS_MERGE_SPEC = MergeSpec(
    ["order_id"],
    {name: f"min({name})" for name in _ORDER_COLUMNS} | {"status": _STATUS_EXPR},
)


def stream_latest_results(
    result_versions: DataFrame, output_dir: str, every: str | None = None
) -> DataFrame:
    """Consume a stream of result versions and return each result's latest version and the time it was first saved."""
    updates = result_versions.select(
        "result_id", *_RESULT_COLUMNS, col("lastupdated").alias("first_saved")
    )
    table = FiledTable(
        result_versions.sparkSession,
        output_dir,
        updates.schema,
        partition_by_id_range("result_id"),
        _LATEST_RESULT_MERGE_SPEC,
    )
    run_stream(updates, lambda batch: batch.add_to(table), output_dir, every)
    return table.read()


def stream_order_statuses(
    orders: DataFrame,
    result_versions: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Consume the order and result streams and return each laboratory order as pending, resulted or cancelled.

    Both streams are mapped to updates keyed by order ID. Updates that arrive before their order are stored
    in the table but excluded from the returned DataFrame until the order arrives.
    """
    is_placed = f"NOT {IS_CANCELLATION} AND NOT voided AND order_type = '{LAB_ORDER}'"
    order_updates = orders.where(f"{IS_CANCELLATION} OR ({is_placed})").selectExpr(
        f"if({IS_CANCELLATION}, previous_order_id, order_id) AS order_id",
        f"if({IS_CANCELLATION}, NULL, patient_id) AS patient_id",
        f"if({IS_CANCELLATION}, NULL, date_created) AS ordered_at",
        f"if({IS_CANCELLATION}, true, NULL) AS cancelled",
    )
    result_updates = result_versions.where(HAS_VALUE).selectExpr(
        "order_id", "lastupdated AS first_result_at"
    )
    updates = (
        union_by_name([order_updates, result_updates])
        .where("order_id IS NOT NULL")
        .selectExpr("*", "string(NULL) AS status")
    )

    table = FiledTable(
        orders.sparkSession,
        output_dir,
        updates.schema,
        partition_by_id_range("order_id"),
        _ORDER_STATUS_MERGE_SPEC,
    )
    run_stream(updates, lambda batch: batch.add_to(table), output_dir, every)
    return table.read().where("ordered_at IS NOT NULL").drop("cancelled")


@job
def stream_lab_result_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert a stream of laboratory result versions into a table of the latest results."""
    result_versions = read_table_stream(spark, data_dir, "lab_result", files_per_batch)
    return stream_latest_results(
        result_versions, resolve_output_dir(spark, output), every
    )


@job
def stream_pending_lab_orders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track laboratory orders as pending, resulted or cancelled from the order and result streams."""
    orders, result_versions = (
        read_table_stream(spark, data_dir, table, files_per_batch)
        for table in ("clinical_orders", "lab_result")
    )
    return stream_order_statuses(
        orders, result_versions, resolve_output_dir(spark, output), every
    )
