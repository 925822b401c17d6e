"""Inpatient treatment charts showing which drugs are due on each day of an admission."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    sequence,
    weekday,
    when,
)

from wardbook.clinical.admissions import filter_admitted_visits
from wardbook.clinical.orders import get_prescriptions
from wardbook.clinical.visits import join_to_visits, get_live_visits
from wardbook.defaults import TODAY
from wardbook.functions.dates import as_date
from wardbook.jobs import job
from wardbook.operators.joins import join_aggregate
from wardbook.sources.records import Records
from wardbook.sources.scratch import materialize
from wardbook.sources.sinks import publish

# The frequencies that list the days of the week on which a drug is given.
WEEKDAY_FREQUENCIES = ("Monday, Wednesday, Friday", "Tuesday,Saturday", "Sunday")

_WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def _is_due(weekday_frequencies: Sequence[str]) -> Column:
    """Return a predicate for whether an active prescription is due on `chart_date`."""
    cases = []
    for frequency in weekday_frequencies:
        day_names = {name.strip() for name in frequency.split(",")}
        if unknown := day_names.difference(_WEEKDAYS):
            raise ValueError(
                f"the frequency {frequency!r} lists {sorted(unknown)}, which are not weekdays"
            )
        is_scheduled_day = weekday("chart_date").isin(
            sorted(map(_WEEKDAYS.index, day_names))
        )
        cases.append(when(col("frequency") == frequency, is_scheduled_day))
    return coalesce(*cases, lit(True))


def build_charts(
    records: Records,
    *,
    weekday_frequencies: Sequence[str] = WEEKDAY_FREQUENCIES,
    today: date = TODAY,
) -> DataFrame:
    """Return one row per admitted visit, drug and day, for the days on which the visit has any active prescription.

    A drug's status is 'inactive' if none of its prescriptions are due, 'stopped' if all its due prescriptions
    are stopped that day, and 'active' otherwise.
    """
    visits = filter_admitted_visits(get_live_visits(records), records).select(
        "visit_id",
        as_date("date_started").alias("visit_begins"),
        coalesce(as_date("date_stopped"), lit(today)).alias("visit_ends"),
    )
    prescriptions = get_prescriptions(records).where("drug_name IS NOT NULL")
    chart_columns = ["drug_name", "frequency", "start_date", "date_stopped", "last_day"]
    orders = materialize(
        join_to_visits(prescriptions, records, visits, voided_too=True).select(
            *visits.columns, *chart_columns
        )
    )

    chart_start = greatest("start_date", "visit_begins")
    chart_end = least("last_day", "visit_ends")
    is_due = _is_due(weekday_frequencies)
    is_active = is_due & ~col("date_stopped").eqNullSafe(col("chart_date"))
    daily_drugs = (
        orders.withColumn(
            "chart_date",
            explode(when(chart_start <= chart_end, sequence(chart_start, chart_end))),
        )
        .groupBy("visit_id", "chart_date")
        .agg(
            collect_set(when(is_due, col("drug_name"))).alias("due"),
            collect_set(when(is_active, col("drug_name"))).alias("going_on"),
        )
    )
    # The arrays hold distinct drug names, so their size is bounded by the formulary.
    visit_drugs = orders.groupBy("visit_id").agg(
        collect_set("drug_name").alias("drugs")
    )
    grid = join_aggregate(daily_drugs, visit_drugs, "visit_id", "inner").withColumn(
        "drug_name", explode("drugs")
    )
    status = (
        when(array_contains("going_on", col("drug_name")), "active")
        .when(array_contains("due", col("drug_name")), "stopped")
        .otherwise("inactive")
    )
    return grid.select("visit_id", "chart_date", "drug_name", status.alias("status"))


@job
def treatment_chart(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Write the day-by-drug treatment chart of every admitted visit."""
    return publish(build_charts(Records(spark, data_dir), **options), output)
