"""Tests for sketch estimates and fitted growth curves against exact results and holdout data."""

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tests.compare import rows, run_duckdb
from wardbook import Records
from wardbook.charts.growth import (
    growth_curve_fit,
    growth_percentiles,
    fit_growth_curves,
)
from wardbook.reports.observations.statistics import (
    approx_measurement_percentiles,
    approx_patients_per_question,
    estimate_distinct_patients,
)
from wardbook.sources.growth_file import PERCENTILES, read_growth_file
from wardbook.sources.schemas import SchemaError

AGE_BANDS = [(0, 61), (0, 5), (6, 11), (12, 23), (24, 61)]
CSV_HEADER = "Gender,Age,3rd,15th,50th,85th,97th\n"

TRAINING_WEIGHTS_SQL = """
    SELECT p.gender, floor((o.obs_datetime::DATE - p.birthdate) / 30.4375)::INTEGER AS age_month,
           o.value_numeric
    FROM obs o JOIN concept c USING (concept_id) JOIN person p USING (person_id)
    WHERE NOT o.voided AND lower(c.full_name) IN ('weight', 'weight in kgs')
      AND o.value_numeric BETWEEN 1 AND 35 AND p.gender IN ('F', 'M') AND age_month BETWEEN 0 AND 61"""


@pytest.fixture(params=["small_dir", "sample_dir", "scrambled_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_percentile_coverage(curves, weights, slack):
    """Assert that the fraction of weights at or below each curve is near its percentile, overall and per age band."""
    curve_lookup = {(row.gender, row.age_month): row for row in curves}
    for gender in {gender for gender, _, _ in weights}:
        for min_age, max_age in AGE_BANDS:
            band_weights = [
                (month, weight)
                for row_gender, month, weight in weights
                if row_gender == gender and min_age <= month <= max_age
            ]
            for name, fraction in PERCENTILES.items() if band_weights else ():
                coverage = np.mean(
                    [
                        weight <= curve_lookup[gender, month][name]
                        for month, weight in band_weights
                    ]
                )
                assert abs(coverage - fraction) <= slack(len(band_weights)), (
                    gender,
                    min_age,
                    max_age,
                    name,
                    coverage,
                )


def test_approx_patient_counts_are_within_tolerance_at_every_cube_level(
    spark, data_dir
):
    _, exact = run_duckdb(
        data_dir,
        """SELECT concept_id, date_trunc('month', obs_datetime)::DATE AS month, count(*), count(DISTINCT person_id)
           FROM obs WHERE NOT voided GROUP BY CUBE (concept_id, month)""",
    )
    estimates = {
        row[:2]: row[2:] for row in rows(approx_patients_per_question(spark, data_dir))
    }
    assert len(estimates) == len(exact)
    for concept_id, month, obs_count, patient_count in exact:
        assert estimates[concept_id, month] == (
            obs_count,
            pytest.approx(patient_count, rel=0.03, abs=1),
        )


def test_stored_monthly_sketches_merge_into_quarterly_estimate(
    spark, large_dir, tmp_path
):
    approx_patients_per_question(spark, large_dir, tmp_path)
    q2_df = spark.read.parquet(str(tmp_path)).where(
        "month BETWEEN '2019-04-01' AND '2019-06-01'"
    )
    ((estimate,),) = rows(
        estimate_distinct_patients(q2_df).where("concept_id IS NULL AND month IS NULL"),
        "patients",
    )
    q2_filter = "obs_datetime >= '2019-04-01' AND obs_datetime < '2019-07-01'"
    _, ((exact,),) = run_duckdb(
        large_dir,
        f"SELECT count(DISTINCT person_id) FROM obs WHERE NOT voided AND {q2_filter}",
    )
    assert estimate == pytest.approx(exact, rel=0.03)


def test_approx_percentiles_have_bounded_rank_error(spark, data_dir):
    _, exact = run_duckdb(
        data_dir,
        """SELECT concept_id, gender, list(value_numeric) FROM obs o LEFT JOIN person USING (person_id)
           WHERE NOT o.voided AND value_numeric IS NOT NULL GROUP BY ALL""",
    )
    estimates = {
        (row.concept_id, row.gender): row
        for row in approx_measurement_percentiles(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact)
    for concept_id, gender, readings in exact:
        row, values = estimates[concept_id, gender], np.array(readings)
        assert (row.readings, row.minimum, row.maximum) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, fraction in PERCENTILES.items():
            assert (values < row[name]).sum() <= (fraction + 0.002) * len(values) + 1
            assert (values <= row[name]).sum() >= (fraction - 0.002) * len(values) - 1


def test_growth_curves_are_monotonic_and_cover_training_weights(spark, data_dir):
    _, weights = run_duckdb(data_dir, TRAINING_WEIGHTS_SQL)
    curves = sorted(growth_curve_fit(spark, data_dir).collect())

    reading_counts = defaultdict(int)
    for gender, month, _ in weights:
        reading_counts[gender, month] += 1
    genders = sorted({gender for gender, _ in reading_counts})
    assert [row[:3] for row in curves] == [
        (gender, month, reading_counts[gender, month])
        for gender in genders
        for month in range(62)
    ]
    percentile_grid = np.array([row[3:] for row in curves]).reshape(len(genders), 62, 5)
    assert (
        (percentile_grid > 0).all()
        and (np.diff(percentile_grid, axis=1) >= 0).all()
        and (np.diff(percentile_grid, axis=2) >= 0).all()
    )
    assert_percentile_coverage(
        curves, weights, slack=lambda count: 0.05 + 1.5 / math.sqrt(count)
    )


def test_growth_curves_generalize_to_holdout_data_and_do_not_depend_on_partitioning(
    hospital,
):
    rng = random.Random(5)
    birthdate = date(2014, 1, 1)

    def generate_weight_sample():
        days = rng.randrange(61 * 30)
        return days, round(
            (3.2 + 1.9 * math.sqrt(days / 30.4375)) * rng.lognormvariate(0, 0.12), 1
        )

    child_id = hospital.person(birthdate=birthdate)
    for days, weight in (generate_weight_sample() for _ in range(4000)):
        hospital.obs(
            None,
            "Weight",
            weight,
            at=datetime(2014, 1, 1) + timedelta(days),
            person_id=child_id,
        )
    records = hospital.records()
    curves_df = fit_growth_curves(records)

    holdout_weights = [
        ("F", int(days / 30.4375), weight)
        for days, weight in (generate_weight_sample() for _ in range(20_000))
    ]
    assert_percentile_coverage(
        curves_df.collect(), holdout_weights, slack=lambda count: 0.06
    )
    repartitioned_records = Records(
        hospital.spark, hospital.data_dir(), {"obs": records.obs.repartition(7)}
    )
    assert rows(fit_growth_curves(repartitioned_records)) == rows(curves_df)


def test_single_weight_gives_flat_curves_with_low_percentiles_just_below_it(hospital):
    hospital.obs(
        hospital.contact(hospital.person(birthdate="2018-01-01", gender="M")),
        "Weight in Kgs",
        9.5,
    )
    assert {row[3:] for row in rows(fit_growth_curves(hospital.records()))} == {
        (9.495, 9.495, 9.5, 9.5, 9.5)
    }


def test_fitted_curves_can_replace_growth_reference_table(spark, sample_dir, tmp_path):
    curves_df = growth_curve_fit(spark, sample_dir, tmp_path)
    (csv_path,) = tmp_path.glob("*.csv")
    assert csv_path.read_text().startswith(CSV_HEADER + "F,0,")
    assert rows(read_growth_file(spark, csv_path)) == rows(curves_df.drop("readings"))

    banded_df = growth_percentiles(spark, sample_dir, table_file=csv_path).where(
        "band IS NOT NULL"
    )
    assert set(rows(banded_df, "reference_age", "median")) <= set(
        rows(curves_df, "age_month", "p50")
    )
    assert {band for (band,) in rows(banded_df, "band")} == set(range(6))


@pytest.mark.parametrize(
    "line",
    [
        "F,1,2,3,4,5",
        "F,1,2,3,,5,6",
        "F,1,2,3,heavy,5,6",
        ",1,2,3,4,5,6",
        "F,1,2,3,NaN,5,6",
        "F,0,2,3,4,5,6",
    ],
)
def test_read_growth_file_rejects_invalid_or_conflicting_rows(spark, tmp_path, line):
    csv_path = tmp_path / "growth.csv"
    csv_path.write_text(f"{CSV_HEADER}F,0,1,2,3,4,5\n{line}\n")
    with pytest.raises(SchemaError):
        read_growth_file(spark, csv_path)
