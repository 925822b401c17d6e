"""Approximate statistics over the full observation table, using fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from wardbook.clinical.observations import observations
from wardbook.clinical.patients import with_patient
from wardbook.functions.dates import truncate_to_month
from wardbook.jobs import job
from wardbook.sources.growth_file import PERCENTILES
from wardbook.sources.records import Records
from wardbook.sources.sinks import publish


def build_patient_sketches(records: Records, *, precision: int = 14) -> DataFrame:
    """Count non-voided observations and build a HyperLogLog sketch of patients per question and month.

    A sketch has 2 ** `precision` registers. At precision 14 it uses at most 16 KB, with a 0.8% standard error.
    """
    return (
        observations(records)
        .groupBy("concept_id", truncate_to_month("obs_datetime").alias("month"))
        .agg(
            count("*").alias("observations"),
            hll_sketch_agg("person_id", precision).alias("sketch"),
        )
    )


def estimate_distinct_patients(sketches_df: DataFrame) -> DataFrame:
    """Sum observation counts and estimate distinct patients per question and month.

    Includes subtotal and grand total rows, where the rolled-up keys are null. The input can be filtered to
    any range of months first, since merging sketches does not double-count patients.
    """
    return sketches_df.cube("concept_id", "month").agg(
        F.sum("observations").alias("observations"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("patients"),
    )


def estimate_percentiles(records: Records, *, accuracy: int = 1000) -> DataFrame:
    """Compute the exact count, min and max and approximate percentiles per numeric question and gender.

    The percentiles have a relative rank error of at most 1 / `accuracy`.
    """
    readings_df = observations(records).where("value_numeric IS NOT NULL")
    summary_df = (
        with_patient(readings_df, records, "person_id", ["gender"])
        .groupBy("concept_id", "gender")
        .agg(
            count("*").alias("readings"),
            F.min("value_numeric").alias("minimum"),
            F.max("value_numeric").alias("maximum"),
            percentile_approx(
                "value_numeric", list(PERCENTILES.values()), accuracy
            ).alias("estimates"),
        )
    )
    return summary_df.withColumns(
        {name: get("estimates", index) for index, name in enumerate(PERCENTILES)}
    ).drop("estimates")


@job
def approx_patients_per_question(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Write patient sketches per question and month, and return the estimated distinct patient counts."""
    return estimate_distinct_patients(
        publish(build_patient_sketches(Records(spark, data_dir), **options), output)
    )


@job
def approx_measurement_percentiles(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Estimate percentiles for every measurement by gender, to calibrate report bands to the hospital's data."""
    return estimate_percentiles(Records(spark, data_dir), **options)
