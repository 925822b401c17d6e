"""Upcoming and past appointments."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    convert_timezone,
    expr,
    lit,
    when,
)

from wardbook.defaults import TODAY
from wardbook.functions.dates import as_date, timestamp_ntz_literal, format_time
from wardbook.jobs import job
from wardbook.sources.records import Records


def build_appointment_board(
    records: Records, *, now: datetime | date = TODAY, zone: str = "+06:00"
) -> DataFrame:
    """Deduplicate appointments and add local times, a slot, a link and a joinable flag to upcoming ones.

    An appointment is upcoming if it starts at or after `now`, which is treated as UTC unless it is
    timezone-aware. `zone` is the clinic's time zone, as a UTC offset or a region ID.
    """
    if isinstance(now, datetime) and now.tzinfo:
        now = now.astimezone(timezone.utc).replace(tzinfo=None)
    is_upcoming = col("start_utc") >= timestamp_ntz_literal(now)
    start, end = (
        convert_timezone(lit("UTC"), lit(zone), column)
        for column in ("start_utc", "end_utc")
    )
    display_columns = {
        "local_date": as_date(start),
        "local_start": start,
        "local_end": end,
        "slot": concat_ws(
            " - ", format_time(start, "h:mm a"), format_time(end, "h:mm a")
        ),
        "link": coalesce("video_link", lit("")),
    }
    return records.appointment.distinct().select(
        "uuid",
        "patient_id",
        when(is_upcoming, "upcoming").otherwise("past").alias("section"),
        "status",
        "start_utc",
        *[
            when(is_upcoming, value).alias(column)
            for column, value in display_columns.items()
        ],
        (is_upcoming & expr("kind = 'Virtual' AND status = 'Scheduled'")).alias(
            "joinable"
        ),
    )


@job
def appointment_board(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List all upcoming and past appointments, with local time slots and links to video consultations."""
    return build_appointment_board(Records(spark, data_dir), **options)
