"""Billing approval status: tag billing lines, apply approval rules and aggregate by visit."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    dayofmonth,
    expr,
    lit,
    max_by,
    when,
)

from wardbook.billing.documents import INVOICE, ORDER, get_current_documents
from wardbook.defaults import TODAY
from wardbook.functions.columns import all_of, any_of
from wardbook.jobs import job
from wardbook.operators.joins import join_aggregate, union_by_name
from wardbook.operators.ranking import latest_per_key
from wardbook.operators.pruning import apply_bloom_filter
from wardbook.sources.records import Records
from wardbook.sources.scratch import materialize
from wardbook.sources.sinks import ReportBundle

NO_VISIT = "no-visit"

# A line matches a rule if it has every tag in at least one of the rule's tag lists.
Rule = Sequence[Sequence[str]]


@dataclass(frozen=True)
class TagRules:
    """Tag-based approval rules. A line is unapproved unless it matches `approve`; `retire` filters it out."""

    approve: Rule = (("INVOICE", "PAID"), ("INVOICE", "NOT_OVERDUE"))
    reject: Rule = (("ORDER", "NON_INVOICED"), ("INVOICE", "OVERDUE", "NOT_PAID"))
    retire: Rule = (("ORDER", "FULLY_INVOICED"),)


_LINE_COLUMNS = (
    "kind",
    "document_id",
    "line_no",
    "document",
    "display_name",
    "tags",
    "approved",
    "order_uuid",
)


def _matches_rule(rule: Rule) -> Column:
    return any_of(all_of(array_contains("tags", tag) for tag in tags) for tags in rule)


def _explode_lines(documents: DataFrame, kind: str, name_column: str) -> DataFrame:
    lines = documents.selectExpr("*", f"posexplode({kind}_lines) AS (place, line)")
    return lines.selectExpr(
        "*",
        f"'{kind}' AS kind",
        "place + 1 AS line_no",
        f"{name_column} AS document",
        "line.display_name",
    )


def _build_order_lines(orders: DataFrame, corrected: bool) -> DataFrame:
    qty_invoiced = col("line.qty_invoiced")
    qty_to_invoice = coalesce("line.qty_to_invoice", lit(0))
    invoice_status = (
        when(qty_invoiced == 0, "NON_INVOICED" if corrected else "NON INVOICED")
        .when(qty_to_invoice <= 0, "FULLY_INVOICED")
        .when(qty_invoiced > 0, "PARTIALLY_INVOICED")
    )
    tags = array_compact(array(lit("ORDER"), invoice_status))
    return _explode_lines(orders, ORDER, "name").withColumns(
        {"tags": tags, "order_uuid": col("line.external_order_id")}
    )


def _build_invoice_lines(
    invoices: DataFrame, orders: DataFrame, today: date, corrected: bool
) -> DataFrame:
    """Explode and tag invoice lines, taking the clinical order UUID from the originating sale order's header."""
    is_overdue = (
        col("date_due") < lit(today)
        if corrected
        else dayofmonth("date_due") >= today.day
    )
    tags = array(
        lit("INVOICE"),
        when(col("state") == "paid", "PAID").otherwise("NOT_PAID"),
        when(is_overdue, "OVERDUE").otherwise("NOT_OVERDUE"),
    )
    headers = latest_per_key(
        orders.where("name IS NOT NULL"), ["name"], ["document_id"]
    ).selectExpr("name AS origin", "struct(external_order_id) AS header")
    lines = _explode_lines(invoices, INVOICE, "number").withColumns(
        {"tags": tags, "origin": col("line.origin")}
    )
    lines_with_header = join_aggregate(lines, headers, "origin")
    return lines_with_header.withColumn(
        "order_uuid", expr("if(header IS NULL, '', header.external_order_id)")
    )


def apply_approval_rules(
    records: Records,
    *,
    rules: TagRules = TagRules(),
    today: date = TODAY,
    corrected: bool = False,
) -> DataFrame:
    """Return the non-retired lines of current orders and sales invoices, with tags and an approval flag.

    The default preserves the billing desk's legacy behavior: 'OVERDUE' compares only the day of the month,
    uninvoiced lines are tagged 'NON INVOICED' (with a space), and the reject rule is ignored. With `corrected`,
    overdue means due before today, the tag is 'NON_INVOICED' as in the rules, and rejection overrides approval.
    """
    orders, invoices = (
        get_current_documents(records.billing_document, kind)
        for kind in (ORDER, INVOICE)
    )
    is_approved = _matches_rule(rules.approve) & ~_matches_rule(
        rules.reject if corrected else ()
    )
    return union_by_name(
        lines.where(~_matches_rule(rules.retire))
        .withColumn("approved", is_approved)
        .select(*_LINE_COLUMNS, "partner_uuid")
        for lines in (
            _build_order_lines(orders, corrected),
            _build_invoice_lines(invoices, orders, today, corrected),
        )
    )


def attach_visits(lines: DataFrame, records: Records) -> DataFrame:
    """Join each line to its clinical order's visit, including voided records. Unmatched lines get 'no-visit'.

    `lines` is scanned several times, so pass a materialized DataFrame.
    """
    candidate_orders = apply_bloom_filter(
        records.clinical_orders, "uuid", lines.select("order_uuid")
    )
    orders = candidate_orders.groupBy(col("uuid").alias("order_uuid")).agg(
        max_by("encounter_id", "order_id").alias("encounter_id")
    )
    visits = records.visit.selectExpr(
        "visit_id", "uuid AS visit_uuid", "date_started", "date_stopped"
    )
    lookup = orders.join(
        records.encounter.select("encounter_id", "visit_id"), "encounter_id"
    ).join(visits, "visit_id")
    joined = lines.where("order_uuid IS NOT NULL").join(
        lookup.drop("encounter_id", "visit_id"), "order_uuid", "left"
    )
    return union_by_name([joined, lines.where("order_uuid IS NULL")]).fillna(
        {"visit_uuid": NO_VISIT}
    )


def summarize_approvals_by_visit(lines: DataFrame) -> DataFrame:
    """Count total and unapproved lines per patient and visit. A visit is approved if no line is unapproved."""
    counts = lines.groupBy(
        "partner_uuid", "visit_uuid", "date_started", "date_stopped"
    ).agg(
        count("*").alias("line_count"),
        count_if(~col("approved")).alias("unapproved_lines"),
    )
    return counts.withColumn("approved", col("unapproved_lines") == 0)


@job
def billing_line_approvals(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Tag every sale order and invoice line, and apply the approval and retirement rules."""
    return apply_approval_rules(Records(spark, data_dir), **options).select(
        *_LINE_COLUMNS
    )


@job
def billing_status_by_visit(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Write the billing approval status per patient and visit, along with the underlying lines.

    The `visits` and `lines` outputs share the join key (partner_uuid, visit_uuid). Lines are not nested under
    their visit because a patient's lines without a visit form a single group of unbounded size.
    """
    records = Records(spark, data_dir)
    with ReportBundle(
        spark, output, f"billing status of {data_dir} with {options}"
    ) as bundle:
        lines = bundle.publish(
            attach_visits(
                materialize(apply_approval_rules(records, **options)), records
            ),
            "lines",
        )
        return bundle.publish(summarize_approvals_by_visit(lines), "visits")
