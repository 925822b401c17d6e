"""Reports on order fulfillment, order results and revision chains."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from wardbook.clinical.details import Details
from wardbook.clinical.observations import (
    Field,
    ValueKind,
    get_field_observations,
    latest_values,
    observations,
)
from wardbook.clinical.orders import DRUG_ORDER, RADIOLOGY_ORDER, get_uncancelled_orders
from wardbook.clinical.visits import join_to_visits, get_recent_visits
from wardbook.defaults import REPORTING_YEAR
from wardbook.functions.columns import any_of
from wardbook.jobs import job
from wardbook.operators.hierarchy import resolve_roots
from wardbook.operators.joins import union_by_name
from wardbook.period import Period
from wardbook.sources.dictionary import display_name
from wardbook.sources.records import Records
from wardbook.sources.sinks import publish

RADIOLOGY_RESULTS = {"summary": Field("Summary", ValueKind.TEXT)}


def list_fulfillment(
    records: Records,
    period: Period,
    *,
    order_types: Sequence[str] = ("Order", DRUG_ORDER),
    details: Details = Details(patient=("identifier",)),
) -> DataFrame:
    """List uncancelled orders created in the period, marked fulfilled if a non-voided observation references them."""
    results = (
        observations(records)
        .groupBy("order_id")
        .agg(
            count("*").alias("result_count"),
            F.min("obs_datetime").alias("first_result_at"),
        )
    )
    orders = records.dictionary.describe(
        get_uncancelled_orders(records, order_types, period),
        "concept_id",
        item="full_name",
    )
    rows = orders.join(results, "order_id", "left").fillna(0, ["result_count"])
    return details.arrange(
        details.add_patient(
            rows.selectExpr("*", "result_count > 0 AS fulfilled"),
            records,
            "patient_id",
            "date_created",
        ),
        ["order_id", "patient_id"],
        details.patient_columns,
        [
            "order_type",
            "item",
            "date_created",
            "fulfilled",
            "result_count",
            "first_result_at",
        ],
    )


def list_recent_orders(
    records: Records,
    *,
    order_type: str = RADIOLOGY_ORDER,
    results: Mapping[str, Field] = RADIOLOGY_RESULTS,
    visits: int = 4,
) -> DataFrame:
    """List uncancelled orders from each patient's latest visits, with their latest `results` and report time."""
    has_value = any_of(
        records.dictionary.asks(field.question) & col(field.kind.value).isNotNull()
        for field in results.values()
    )
    latest_results = (
        get_field_observations(records, results)
        .where(has_value)
        .groupBy("order_id")
        .agg(
            *latest_values(records, results), F.max("obs_datetime").alias("reported_at")
        )
    )
    recent_visits = get_recent_visits(records, visits).select("visit_id")
    orders = join_to_visits(
        get_uncancelled_orders(records, [order_type]),
        records,
        recent_visits,
        voided_too=True,
    )
    return (
        records.dictionary.describe(orders, "concept_id", item=display_name())
        .select("order_id", "patient_id", "visit_id", "date_created", "item")
        .join(latest_results, "order_id", "left")
    )


def resolve_revision_chains(records: Records) -> DataFrame:
    """Return one row per root order with its revision chain's size, depth and deepest non-voided order.

    An order whose previous order is missing is a root. Orders whose ancestry contains a cycle are excluded.
    """
    orders = records.clinical_orders.selectExpr(
        "order_id AS id",
        "previous_order_id AS parent",
        "order_action",
        "voided",
        "struct(order_id AS root_order_id, patient_id, order_type) AS root",
    )
    roots = orders.where("parent IS NULL").withColumn("steps", lit(0))
    resolved = resolve_roots(
        orders.where("parent IS NOT NULL"), {"root": lambda upper, lower: upper}
    )
    # If the topmost parent reference is dangling, the order with that reference is the root, so subtract a step.
    descendants = resolved.join(
        roots.selectExpr("id AS parent", "root AS original"), "parent", "left"
    ).withColumns(
        {
            "root": coalesce("original", "root"),
            "steps": expr("if(original IS NULL, steps - 1, steps)"),
        }
    )
    chains = (
        union_by_name([roots, descendants.drop("original")])
        .groupBy("root.root_order_id", "root.patient_id", "root.order_type")
        .agg(
            count("*").alias("chain_size"),
            F.max("steps").cast("int").alias("max_depth"),
            expr(
                "max(struct(steps, id, order_action)) FILTER (WHERE NOT voided) AS final"
            ),
        )
    )
    return chains.selectExpr(
        "* EXCEPT (final)",
        "final.id AS final_order_id",
        "final.order_action AS final_action",
    )


@job
def order_fulfillment(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Write the orders created in a period and whether a result was recorded for each."""
    return publish(
        list_fulfillment(Records(spark, data_dir), period, **options), output
    )


@job
def orders_with_results(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List each patient's recent radiology orders with the reported summary."""
    return list_recent_orders(Records(spark, data_dir), **options)


@job
def order_revision_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each original order to its final state after revisions and cancellations."""
    return resolve_revision_chains(Records(spark, data_dir))
