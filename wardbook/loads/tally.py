"""Persisted monthly counts of coded answers, refreshed incrementally for late-arriving and voided rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from wardbook.functions.columns import any_of, holds
from wardbook.functions.dates import timestamp_ntz_literal, truncate_to_month
from wardbook.jobs import job
from wardbook.operators.joins import union_by_name
from wardbook.sources.filed_table import FiledTable, partition_by_month
from wardbook.sources.records import Records
from wardbook.sources.scratch import resolve_output_dir

_GROUP_KEYS = ("month", "concept_id", "value_coded")


def _is_active_at(cut: datetime) -> Column:
    """Return whether an observation had been created, and not yet voided, as of `cut`."""
    cutoff = timestamp_ntz_literal(cut)
    return (col("date_created") < cutoff) & (
        ~col("voided") | holds(col("date_voided") >= cutoff)
    )


def _count_answers(obs: DataFrame) -> DataFrame:
    coded_obs = obs.where("value_coded IS NOT NULL").withColumn(
        "month", truncate_to_month("obs_datetime")
    )
    return coded_obs.groupBy(*_GROUP_KEYS).agg(count("*").alias("answers"))


def _is_in_month(first_day: str) -> Column:
    return expr(
        f"obs_datetime >= DATE '{first_day}' AND obs_datetime < add_months(DATE '{first_day}', 1)"
    )


class IncrementalAnswerCounts:
    """Maintains the `answers` count per month, question and coded answer.

    The watermark is committed atomically with the counts, so no change is applied twice.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = "month date, concept_id bigint, value_coded bigint, answers bigint"
        self.table = FiledTable(spark, folder, schema, partition_by_month("month"))

    @property
    def cut(self) -> datetime | None:
        """The watermark: counts reflect all rows created or voided before it. None before the initial load."""
        watermark = self.table.progress
        return datetime.fromisoformat(watermark) if watermark else None

    def start(self, obs: DataFrame, cut: datetime) -> None:
        """Rebuild all counts as of `cut`."""
        self.table.replace(
            _count_answers(obs.where(_is_active_at(cut))),
            self.table.parts(),
            cut.isoformat(),
        )

    def refresh(self, obs: DataFrame, until: datetime | None = None) -> None:
        """Recompute only the month partitions with answers created or voided since the watermark.

        Pass the extract timestamp as `until` to count those months as of that time and advance the watermark
        to it. Otherwise all non-voided rows are counted and the watermark is unchanged, because a mistyped date
        in the data must never advance it. The refresh is idempotent in both cases.
        """
        watermark = self.cut
        if watermark is None:
            raise ValueError("the tally has not been started")
        if until is not None and until <= watermark:
            return
        since = timestamp_ntz_literal(watermark)
        changed = obs.where(
            (col("date_created") >= since) | (col("date_voided") >= since)
        )
        stale_months = changed.where("value_coded IS NOT NULL").select(
            truncate_to_month("obs_datetime").cast("string")
        )
        months = [month for (month,) in stale_months.distinct().collect()]
        active_obs = obs.where(
            any_of(map(_is_in_month, months))
            & (_is_active_at(until) if until else ~col("voided"))
        )
        self.table.replace(
            _count_answers(active_obs), months, (until or watermark).isoformat()
        )


@job
def monthly_tally_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut: datetime = datetime(2019, 12, 1),
    until: datetime | None = None,
) -> DataFrame:
    """Refresh the stored monthly counts of coded answers and return each group's count before and after.

    If no counts exist yet, they are initialized as of `cut`. `until` is the extract timestamp.
    """
    obs = Records(spark, data_dir).obs
    counts = IncrementalAnswerCounts(spark, resolve_output_dir(spark, output))
    if counts.cut is None:
        counts.start(obs, cut)
    before = counts.table.read().withColumnRenamed("answers", "count_before")
    counts.refresh(obs, until)
    after = counts.table.read().withColumnRenamed("answers", "count_after")
    count_columns = ["count_before", "count_after"]
    return (
        union_by_name([before, after])
        .groupBy(*_GROUP_KEYS)
        .agg(*[F.sum(column).alias(column) for column in count_columns])
        .fillna(0, count_columns)
    )
