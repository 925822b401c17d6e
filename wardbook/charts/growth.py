"""Compare weights with a weight-for-age reference table, and fit such a table to the hospital's pediatric data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, explode, expr, floor, lead, sequence

from wardbook.clinical.observations import observations
from wardbook.clinical.patients import with_patient
from wardbook.clinical.visits import join_to_visits, get_recent_visits
from wardbook.functions.dates import age_in_months
from wardbook.jobs import job
from wardbook.operators.curves import fit_rising_quantiles
from wardbook.sources.growth_file import (
    PERCENTILES,
    read_growth_file,
    write_growth_file,
)
from wardbook.sources.records import Records
from wardbook.sources.scratch import materialize

MAX_AGE_MONTHS = 61

# A child's weight outside this range (in kg) is treated as a data entry error.
PLAUSIBLE_WEIGHT_RANGE = (1, 35)


def _explode_age_intervals(reference_df: DataFrame) -> DataFrame:
    """Add `next_age` to each growth table row and explode it to one row per whole `month` it can apply to."""
    intervals = reference_df.distinct().withColumn(
        "next_age", lead("age").over(Window.partitionBy("gender").orderBy("age"))
    )
    months = sequence(floor("age"), floor(coalesce("next_age", "age")))
    return intervals.withColumn("month", explode(months)).withColumnRenamed(
        "gender", "sex"
    )


def assign_percentile_bands(
    records: Records,
    reference_df: DataFrame | None = None,
    *,
    question: str = "Weight",
    visits: int = 20,
) -> DataFrame:
    """Match each weight from a patient's recent visits to the highest reference age at or below the child's age.

    `band` is how many of the five percentiles are at or below the weight. It is null outside the reference
    table's age range.
    """
    recent_visits = get_recent_visits(records, visits).select("visit_id")
    weights = join_to_visits(
        observations(records, [question]).where("value_numeric IS NOT NULL"),
        records,
        recent_visits,
    )
    weights_with_age = with_patient(
        weights, records, "person_id", ["gender", "birthdate"]
    ).withColumns(
        {
            "weight": col("value_numeric"),
            "age_months": age_in_months("birthdate", "obs_datetime"),
        }
    )
    if reference_df is None:
        intervals = records.broadcast_if_small(
            _explode_age_intervals(records.growth_reference), "growth_reference"
        )
    else:
        intervals = _explode_age_intervals(reference_df)
    join_condition = expr(
        "gender = sex AND floor(age_months) = month"
        " AND (age_months = age OR (age_months > age AND age_months < next_age))"
    )
    band_expr = " + ".join(f"int({percentile} <= weight)" for percentile in PERCENTILES)
    return weights_with_age.join(intervals, join_condition, "left").selectExpr(
        "obs_id",
        "person_id",
        "weight",
        "age_months",
        "age AS reference_age",
        "p50 AS median",
        f"{band_expr} AS band",
    )


def fit_growth_curves(
    records: Records, *, questions: Sequence[str] = ("Weight", "Weight in Kgs")
) -> DataFrame:
    """Return the reading count and five monotonic percentiles per sex and month of age, up to five years."""
    weights = observations(records, questions).where(
        col("value_numeric").between(*PLAUSIBLE_WEIGHT_RANGE)
    )
    demographics = records.person.where("gender IN ('F', 'M')").select(
        "person_id", "gender", "birthdate"
    )
    training_df = weights.join(demographics, "person_id").withColumn(
        "age_month", floor(age_in_months("birthdate", "obs_datetime")).cast("int")
    )
    return fit_rising_quantiles(
        training_df,
        "gender",
        step="age_month",
        last_step=MAX_AGE_MONTHS,
        value="value_numeric",
        quantiles=PERCENTILES,
    )


@job
def growth_percentiles(
    spark: SparkSession, data_dir: str, table_file: str | None = None, **options
) -> DataFrame:
    """Assign each recent weight a percentile band by sex and age, using the reference table or a CSV file."""
    reference_df = read_growth_file(spark, table_file) if table_file else None
    return assign_percentile_bands(Records(spark, data_dir), reference_df, **options)


@job
def growth_curve_fit(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Fit local weight-for-age curves and write them as a CSV file that `growth_percentiles` accepts."""
    curves = materialize(fit_growth_curves(Records(spark, data_dir), **options))
    write_growth_file(curves.withColumnRenamed("age_month", "age"), output)
    return curves
