"""Upsert batches of fetched orders and invoices into typed tables. Batches may arrive out of order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from wardbook.billing.documents import (
    DOCUMENT_SCHEMAS,
    INVOICE,
    ORDER,
    Filter,
    matches_filters,
    parse_fetches,
)
from wardbook.jobs import job
from wardbook.operators.joins import union_by_name
from wardbook.session import run_concurrently
from wardbook.sources.filed_table import MergeSpec, FiledTable, partition_by_id_range
from wardbook.sources.records import Records
from wardbook.sources.schemas import get_schema
from wardbook.sources.scratch import materialize, resolve_output_dir


class DocumentStore:
    """Store for the `order`, `invoice` and `quarantine` tables under one root directory.

    `filters` and `fields` select the documents and fields to store for each kind; use the same settings for
    every batch. A version that fails the filters is stored as a tombstone (ID and timestamp only), so a
    late-arriving older version cannot replace it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        filters: Mapping[str, Sequence[Filter]] | None = None,
        fields: Mapping[str, Sequence[str]] | None = None,
    ) -> None:
        self._spark = spark
        self._filters = filters or {}
        self._fields, self._tables = {}, {}
        for kind, ddl in DOCUMENT_SCHEMAS.items():
            document_schema = StructType.fromDDL(ddl)
            self._fields[kind] = list((fields or {}).get(kind, document_schema.names))
            metadata_schema = StructType.fromDDL(
                "document_id bigint, fetched_at timestamp_ntz, selected boolean"
            )
            schema = StructType(
                [
                    *metadata_schema,
                    *[document_schema[name] for name in self._fields[kind]],
                ]
            )
            upsert_spec = MergeSpec(
                ["document_id"],
                {name: f"max_by({name}, fetched_at)" for name in schema.names[1:]},
            )
            self._tables[kind] = FiledTable(
                spark,
                f"{folder}/{kind}",
                schema,
                partition_by_id_range("document_id"),
                upsert_spec,
            )
        fetch_schema = get_schema("billing_document")
        dedup_spec = MergeSpec(fetch_schema.names, {})
        self._quarantine = FiledTable(
            spark,
            f"{folder}/quarantine",
            fetch_schema,
            partition_by_id_range("document_id"),
            dedup_spec,
        )

    def load(self, fetches: DataFrame) -> None:
        """Upsert one batch, parsing each body once. Reloading is idempotent, even after an interrupted load."""
        malformed_body = expr("if(document IS NULL, body, NULL)")
        materialize_args = [
            (parse_fetches(fetches, kind).withColumn("body", malformed_body),)
            for kind in self._tables
        ]
        parsed = dict(
            zip(
                self._tables,
                run_concurrently(self._spark, materialize, materialize_args),
            )
        )
        upserts = [
            (table, self._versions(parsed[kind], kind))
            for kind, table in self._tables.items()
        ]
        malformed_fetches = union_by_name(
            df.where("document IS NULL").drop("document") for df in parsed.values()
        )
        run_concurrently(
            self._spark,
            FiledTable.add,
            [*upserts, (self._quarantine, malformed_fetches)],
        )

    def documents(self, kind: str) -> DataFrame:
        """Return the stored documents of the given kind, with their nested lines."""
        return self._tables[kind].read().where("selected").drop("selected")

    def quarantined(self) -> DataFrame:
        """Return the raw fetches whose body failed to parse."""
        return self._quarantine.read()

    def _versions(self, parsed: DataFrame, kind: str) -> DataFrame:
        """Project successfully parsed fetches to the target table's schema."""
        flagged = parsed.where("document IS NOT NULL").withColumn(
            "selected", matches_filters(kind, self._filters.get(kind, ()))
        )
        field_exprs = [
            f"if(selected, document.{name}, NULL) AS {name}"
            for name in self._fields[kind]
        ]
        return flagged.selectExpr("document_id", "fetched_at", "selected", *field_exprs)


def summarize_store(store: DocumentStore) -> DataFrame:
    """Return one summary row per stored document. Fields that are not stored are null."""
    exprs_by_kind = {
        ORDER: (
            "name",
            "date(date_order)",
            "string(NULL)",
            "date(NULL)",
            "order_lines",
        ),
        INVOICE: ("number", "date", "state", "date_due", "invoice_lines"),
    }
    summaries = []
    for kind, (
        document,
        document_date,
        state,
        date_due,
        lines,
    ) in exprs_by_kind.items():
        stored = store.documents(kind)
        missing_fields = [
            field
            for field in StructType.fromDDL(DOCUMENT_SCHEMAS[kind])
            if field.name not in stored.columns
        ]
        conformed = stored.withColumns(
            {field.name: lit(None).cast(field.dataType) for field in missing_fields}
        )
        summaries.append(
            conformed.selectExpr(
                f"'{kind}' AS kind",
                "document_id",
                "fetched_at",
                f"{document} AS document",
                "partner_uuid",
                f"{document_date} AS document_date",
                f"{state} AS state",
                f"{date_due} AS date_due",
                f"coalesce(array_size({lines}), 0) AS line_count",
            )
        )
    return union_by_name(summaries)


@job
def billing_document_load(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Upsert a batch of fetched orders and invoices into typed tables, and summarize the stored documents."""
    store = DocumentStore(spark, resolve_output_dir(spark, output), **options)
    store.load(Records(spark, data_dir).billing_document)
    return summarize_store(store)
