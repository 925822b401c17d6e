"""Test billing rules and the document store. All documents are synthetic, and some are deliberately malformed."""

import json
from datetime import date

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from tests.compare import assert_matches_statement, rows
from wardbook import Records
from wardbook.billing.approvals import (
    TagRules,
    billing_status_by_visit,
    apply_approval_rules,
)
from wardbook.billing.documents import parse_fetches
from wardbook.billing.load import DocumentStore, billing_document_load, summarize_store


def add_billing_document(hospital, kind, document_id, body, at="2019-01-10"):
    raw_body = json.dumps(body) if isinstance(body, dict) else body
    hospital.add(
        "billing_document",
        document_id=document_id,
        kind=kind,
        fetched_at=at,
        body=raw_body,
    )


def invoice(**fields):
    return {
        "type": "out_invoice",
        "state": "open",
        "partner_uuid": "p",
        "invoice_lines": [{"id": 1}],
    } | fields


def test_parser_accepts_only_a_single_complete_json_object(hospital):
    valid_bodies = [
        "{}",
        ' {"id": 1, "unknown": [{"date": 5}]}\n',
        '{"date_order": null, "order_lines": null}',
    ]
    malformed_bodies = [
        None,
        "",
        "null",
        "5",
        "[{}]",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]}",
        "{'id': 1}",
        '{"id": 1',
        '{"a": NaN}',
        "<html>",
    ]
    for document_id, body in enumerate(valid_bodies + malformed_bodies):
        add_billing_document(hospital, "order", document_id, body)
    parsed_df = parse_fetches(hospital.records().billing_document, "order")
    assert rows(parsed_df.where("document IS NOT NULL"), "body") == sorted(
        (body,) for body in valid_bodies
    )


def test_order_lines_are_tagged_by_their_quantities(hospital):
    quantities = [(0, 2), (1, 1), (2, -1), (-1, 1), (None, None)]
    add_billing_document(
        hospital,
        "order",
        1,
        {
            "order_lines": [
                {"qty_invoiced": invoiced, "qty_to_invoice": to_invoice}
                for invoiced, to_invoice in quantities
            ]
        },
    )
    lines_df = apply_approval_rules(hospital.records(), rules=TagRules(retire=()))
    assert [tags[1:] for _, tags in rows(lines_df, "line_no", "tags")] == [
        ["NON INVOICED"],
        ["PARTIALLY_INVOICED"],
        ["FULLY_INVOICED"],
        [],
        ["FULLY_INVOICED"],
    ]


@pytest.mark.parametrize(("corrected", "approved"), [(False, True), (True, False)])
def test_invoice_due_last_month_is_overdue_only_in_corrected_mode(
    hospital, corrected, approved
):
    add_billing_document(hospital, "invoice", 1, invoice(date_due="2018-12-05"))
    lines_df = apply_approval_rules(
        hospital.records(), today=date(2019, 1, 10), corrected=corrected
    )
    assert rows(lines_df, "approved") == [(approved,)]


@pytest.mark.parametrize(("corrected", "approved"), [(False, True), (True, False)])
def test_rejection_overrides_approval_only_in_corrected_mode(
    hospital, corrected, approved
):
    add_billing_document(hospital, "order", 1, {"order_lines": [{"qty_invoiced": 0}]})
    lines_df = apply_approval_rules(
        hospital.records(), rules=TagRules(approve=[["ORDER"]]), corrected=corrected
    )
    assert rows(lines_df, "approved") == [(approved,)]


def test_visit_is_unapproved_if_any_line_is_unapproved(hospital, tmp_path):
    hospital.order(hospital.contact(), "Hb", "Lab Order")
    order_line = {"qty_invoiced": 0, "external_order_id": "order-1"}
    add_billing_document(
        hospital,
        "order",
        1,
        {
            "name": "S1",
            "partner_uuid": "p",
            "external_order_id": "order-1",
            "order_lines": [order_line],
        },
    )
    add_billing_document(
        hospital,
        "invoice",
        1,
        invoice(state="paid", invoice_lines=[{"origin": "S1"}, {"origin": "unknown"}]),
    )

    status_df = billing_status_by_visit(
        hospital.spark, hospital.data_dir(), output=tmp_path
    )
    assert rows(status_df, "visit_uuid", "line_count", "approved") == [
        ("no-visit", 1, True),
        ("visit-1", 2, False),
    ]
    assert rows(
        hospital.spark.read.parquet(f"{tmp_path}/lines"), "visit_uuid", "kind"
    ) == [
        ("no-visit", "invoice"),
        ("visit-1", "invoice"),
        ("visit-1", "order"),
    ]


def test_batch_loads_are_order_independent_and_idempotent(
    spark, scrambled_dir, tmp_path
):
    fetches_df = Records(spark, scrambled_dir).billing_document
    for batch_id in (2, 0, 1, 2):
        DocumentStore(spark, tmp_path).load(
            fetches_df.where(pmod(xxhash64("fetched_at"), lit(3)) == batch_id)
        )
    assert_matches_statement(
        summarize_store(DocumentStore(spark, tmp_path)),
        billing_document_load,
        scrambled_dir,
    )


def test_late_arriving_older_version_does_not_restore_refunded_invoice(
    hospital, tmp_path
):
    add_billing_document(hospital, "invoice", 1, invoice(), at="2019-01-01")
    add_billing_document(
        hospital, "invoice", 1, invoice(type="out_refund"), at="2019-01-02"
    )
    add_billing_document(hospital, "invoice", 1, "<html>", at="2019-01-03")
    fetches_df = hospital.records().billing_document
    store = DocumentStore(hospital.spark, tmp_path)
    store.load(fetches_df.where("day(fetched_at) > 1"))
    store.load(fetches_df.where("day(fetched_at) <> 2"))
    assert store.documents("invoice").isEmpty()
    assert rows(store.quarantined(), "body") == [("<html>",)]


def test_store_applies_document_filters_and_field_projection(hospital, tmp_path):
    add_billing_document(
        hospital, "invoice", 1, invoice(date="2019-01-05", number="I1")
    )
    add_billing_document(hospital, "invoice", 2, invoice(date="2018-01-05"))
    add_billing_document(
        hospital, "invoice", 3, invoice(date="2019-01-05", state="cancel")
    )
    options = {
        "filters": {
            "invoice": [("date", ">=", "2019-01-01"), ("state", "in", ["open", "paid"])]
        },
        "fields": {"invoice": ["invoice_lines"]},
    }
    summary_df = billing_document_load(
        hospital.spark, hospital.data_dir(), tmp_path, **options
    )
    assert rows(summary_df, "document_id", "document", "line_count") == [(1, None, 1)]
    stored_df = DocumentStore(hospital.spark, tmp_path, **options).documents("invoice")
    assert stored_df.columns == ["document_id", "fetched_at", "invoice_lines"]


def test_unknown_comparison_operator_raises(hospital):
    with pytest.raises(ValueError, match="unknown comparison"):
        billing_document_load(
            hospital.spark, hospital.data_dir(), filters={"order": [("name", "~", "S")]}
        )


def test_body_cannot_escape_json_envelope(hospital):
    # Deliberately malformed bodies that try to close the parser's JSON envelope early.
    for body in ('{"id":1}],"closed":true} junk', '{"id":1}],"seal":""} junk'):
        hospital.add(
            "billing_document", kind="order", fetched_at="2019-01-01", body=body
        )
    assert rows(hospital.run("billing_document_load")) == []
