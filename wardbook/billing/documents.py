"""Parse fetched JSON bodies into typed sale orders and invoices."""

from __future__ import annotations

import operator
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, from_json, inline, lit, max_by

from wardbook.functions.columns import all_of, holds

ORDER = "order"
INVOICE = "invoice"

DOCUMENT_SCHEMAS = {
    ORDER: """struct<
        id bigint, name string, date_order timestamp_ntz, partner_uuid string, external_order_id string,
        order_lines array<struct<
            id bigint, display_name string, qty_invoiced double, qty_to_invoice double,
            external_order_id string>>>""",
    INVOICE: """struct<
        id bigint, number string, type string, state string, date date, date_due date, partner_uuid string,
        invoice_lines array<struct<id bigint, display_name string, origin string>>>""",
}

# A filter predicate on a document: (field, comparison, value).
Filter = tuple[str, str, object]

# Refunds and supplier bills are also stored as invoices, but are irrelevant to patient visits.
BASE_FILTERS: dict[str, Sequence[Filter]] = {
    ORDER: (),
    INVOICE: (("type", "=", "out_invoice"),),
}

_COMPARISONS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda field, values: field.isin(*values),
    "not in": lambda field, values: ~field.isin(*values),
    "like": lambda field, pattern: field.like(pattern),
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "columnNameOfCorruptRecord": "damaged",
}


def parse_fetches(fetches: DataFrame, kind: str) -> DataFrame:
    """Parse fetches of one kind into a `document` column, null unless the body is exactly one valid JSON object.

    `from_json` stops after the first value and ignores trailing content. The body is therefore wrapped in
    an envelope that only validates if the body is exactly one value. The envelope ends with a random sentinel,
    so a body cannot pass validation by closing the envelope early.
    """
    sentinel = uuid.uuid4().hex
    wrapped_body = concat(lit('{"values":['), "body", lit(f'],"seal":"{sentinel}"}}'))
    schema = f"values array<{DOCUMENT_SCHEMAS[kind]}>, seal string, damaged string"
    # Expand the struct with a generator so downstream filters do not re-parse the body.
    envelope = inline(array(from_json(wrapped_body, schema, _STRICT_JSON_OPTIONS)))
    parsed = fetches.where(col("kind") == kind).select("*", envelope)
    is_valid = f"seal = '{sentinel}' AND damaged IS NULL AND size(values) = 1"
    return parsed.selectExpr(
        *fetches.columns, f"if({is_valid}, values[0], NULL) AS document"
    )


def get_latest_versions(parsed: DataFrame) -> DataFrame:
    """Return the most recently fetched valid `document` and its `fetched_at` for each `document_id`."""
    valid_by_id = parsed.where("document IS NOT NULL").groupBy("document_id")
    return valid_by_id.agg(
        F.max("fetched_at").alias("fetched_at"),
        max_by("document", "fetched_at").alias("document"),
    )


def matches_filters(kind: str, filters: Sequence[Filter] = ()) -> Column:
    """Return a non-null predicate that checks `document` against `filters` and the base filters for `kind`."""
    conditions = []
    for field, comparison, value in (*BASE_FILTERS[kind], *filters):
        if comparison not in _COMPARISONS:
            raise ValueError(
                f"unknown comparison {comparison!r}; use one of {list(_COMPARISONS)}"
            )
        conditions.append(_COMPARISONS[comparison](col("document")[field], value))
    return holds(all_of(conditions))


def get_current_documents(fetches: DataFrame, kind: str) -> DataFrame:
    """Return the latest version of each order or sales invoice, with its fields flattened into columns."""
    return (
        get_latest_versions(parse_fetches(fetches, kind))
        .where(matches_filters(kind))
        .select("document_id", "document.*")
    )
