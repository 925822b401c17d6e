"""Process a queue of report requests, with support for resuming interrupted runs.

A request is done only once a status with its output path has been persisted. Each attempt writes to a hidden
staging directory, which then replaces the request's output under `reports`, so retries never duplicate rows.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Sequence
from datetime import date
from itertools import groupby

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from wardbook.defaults import TODAY
from wardbook.functions.columns import explode_matching_cases
from wardbook.functions.dates import truncate_to_month
from wardbook.jobs import job
from wardbook.operators.ranking import latest_per_key
from wardbook.period import Period
from wardbook.plans.catalog import (
    EXAMPLE_CATALOG,
    EXAMPLE_REQUESTS,
    Catalog,
    ReportRequest,
    report_folder_name,
    read_catalog,
    read_requests,
)
from wardbook.plans.report_types import ReportPlan
from wardbook.session import run_concurrently
from wardbook.sources.files import HadoopPath
from wardbook.sources.records import Records
from wardbook.sources.scratch import resolve_output_dir
from wardbook.sources.sinks import StagingArea, publish, read_report, write_rows

DONE = "done"
REJECTED = "rejected"
FAILED = "failed"

_log = logging.getLogger(__name__)


class StatusLog:
    """An append-only JSON Lines log of request statuses. The latest run's entry takes precedence."""

    _SCHEMA = (
        "run int, report string, start date, end date,"
        " status string, row_count bigint, output_path string, reason string"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = HadoopPath(spark, f"{folder}/status")
        self._run = len(self._folder.names())

    def record(self, statuses: dict[ReportRequest, dict]) -> None:
        lines = [
            json.dumps(
                {
                    "run": self._run,
                    "report": request.report,
                    **vars(request.period),
                    **status,
                },
                default=str,
            )
            for request, status in statuses.items()
        ]
        (self._folder / f"{self._run:06d}-{uuid.uuid4().hex}.json").create_text(
            "\n".join(lines)
        )

    def read(self) -> DataFrame:
        """Return the latest status of every logged request, with a `reason` if it failed or was rejected."""
        if not self._folder.exists():
            return self._spark.createDataFrame([], self._SCHEMA).limit(0)
        log_df = self._spark.read.json(str(self._folder), self._SCHEMA)
        return latest_per_key(log_df, ["report", "start", "end"], ["run"])

    def of(self, requests: Sequence[ReportRequest]) -> DataFrame:
        request_keys = [f"{request.report}_{request.period}" for request in requests]
        return (
            self.read()
            .where(concat_ws("_", "report", "start", "end").isin(request_keys))
            .drop("run")
        )

    def finished(self, requests: Sequence[ReportRequest]) -> set[ReportRequest]:
        done_df = (
            self.of(requests)
            .where(col("status") == DONE)
            .select("report", "start", "end")
        )
        return {
            ReportRequest(report, Period(start, end))
            for report, start, end in done_df.collect()
        }


def _write_listing(
    records: Records,
    plan: ReportPlan,
    periods: Sequence[Period],
    staging_dir: str,
    file_format: str,
) -> dict[Period, int]:
    """Run a listing once, write each row to every matching period's partition, and return row counts by period."""
    df = plan.report(records, Period.spanning(periods))
    period_col = explode_matching_cases(
        (period.covers(plan.dated_by), lit(str(period))) for period in periods
    )
    schema = write_rows(
        df.withColumn("requested", period_col), staging_dir, file_format, ["requested"]
    )

    written_df = read_report(records.spark, staging_dir, schema, file_format)
    counts = dict(written_df.groupBy("requested").count().collect())
    for period in periods:
        if str(period) not in counts:
            write_rows(df.limit(0), f"{staging_dir}/{_folder_of(period)}", file_format)
    return {period: counts.get(str(period), 0) for period in periods}


def _folder_of(period: Period) -> str:
    return f"requested={period}"


def _write(
    records: Records,
    plan: ReportPlan,
    requests: Sequence[ReportRequest],
    folder: str,
    file_format: str,
) -> dict[ReportRequest, dict]:
    """Stage the output for a batch of requests, move it to its final paths, and return the request statuses."""
    report = requests[0].report
    periods = [request.period for request in requests]
    staging = StagingArea(records.spark, folder)
    if plan.dated_by:
        counts = _write_listing(
            records, plan, periods, str(staging.folder), file_format
        )
    else:
        (period,) = periods
        df = plan.report(records, period)
        staging_path = str(staging.folder / _folder_of(period))
        counts = {
            period: publish(
                df, staging_path, order_by=plan.order_by, file_format=file_format
            ).count()
        }
    statuses = {}
    for period, count in counts.items():
        output_path = staging.deliver(
            _folder_of(period),
            f"reports/{report_folder_name(report)}/{_folder_of(period)}",
        )
        statuses[ReportRequest(report, period)] = {
            "status": DONE,
            "row_count": count,
            "output_path": str(output_path),
        }
    return statuses


def _batch_requests(
    catalog: Catalog, requests: Sequence[ReportRequest]
) -> list[list[ReportRequest]]:
    """Batch requests that can share one execution, so that a listing is scanned once for all periods."""
    batches = []
    for report, group in groupby(sorted(requests), key=lambda request: request.report):
        plan = catalog.plans.get(report)
        batches += (
            [list(group)]
            if plan is None or plan.dated_by
            else [[request] for request in group]
        )
    return batches


def process_requests(
    records: Records,
    catalog: Catalog,
    requests: Sequence[ReportRequest],
    folder: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Process pending requests and return the status of all given requests.

    A request is rejected if its catalog entry is missing or invalid, and marked as failed if Spark cannot
    compute it. Neither blocks other requests, and both are retried on the next run.
    """
    status_log = StatusLog(records.spark, folder)

    def process_batch(batch: list[ReportRequest]) -> None:
        report = batch[0].report
        if report not in catalog.plans:
            reason = catalog.faults.get(report, "the catalog has no such report")
            status_log.record(
                dict.fromkeys(batch, {"status": REJECTED, "reason": reason})
            )
            return
        try:
            statuses = _write(
                records, catalog.plans[report], batch, folder, file_format
            )
        except (PySparkException, Py4JJavaError, ValueError, OSError) as error:
            _log.exception("report %s failed", report)
            statuses = dict.fromkeys(batch, {"status": FAILED, "reason": str(error)})
        status_log.record(statuses)

    finished = status_log.finished(requests)
    pending = [request for request in requests if request not in finished]
    run_concurrently(
        records.spark,
        process_batch,
        [(batch,) for batch in _batch_requests(catalog, pending)],
    )
    return status_log.of(requests)


@job
def report_queue_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    catalog: str = EXAMPLE_CATALOG,
    requests: str = EXAMPLE_REQUESTS,
    today: date = TODAY,
) -> DataFrame:
    """Write the requested catalog reports that are still pending and return each request's status."""
    status_df = process_requests(
        Records(spark, data_dir),
        read_catalog(spark, catalog, today),
        read_requests(spark, requests),
        resolve_output_dir(spark, output),
    )
    return status_df.select(
        "report",
        truncate_to_month("start").alias("month"),
        "status",
        "row_count",
        "output_path",
    )
