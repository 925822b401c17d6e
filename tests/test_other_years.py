"""Check that jobs do not hardcode default dates: shifting data and options by 28 years must not change metrics."""

from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from wardbook import Period
from wardbook.defaults import REPORTING_YEAR, TODAY
from wardbook.jobs import get_all_jobs
from wardbook.sources.schemas import TABLE_SCHEMAS

# Weekdays and leap days repeat after 28 years.
DATE_SHIFT = timedelta(days=28 * 365 + 7)

SHIFTED_PERIOD = {
    "period": Period(REPORTING_YEAR.start + DATE_SHIFT, REPORTING_YEAR.end + DATE_SHIFT)
}
SHIFTED_TODAY = {"today": TODAY + DATE_SHIFT}

# Shifted date options for jobs that depend on the current date or use the period in more than one place.
SHIFTED_JOB_OPTIONS = {
    "active_drug_regimens": SHIFTED_TODAY,
    "admission_details": SHIFTED_TODAY,
    "admission_worklist": SHIFTED_PERIOD | SHIFTED_TODAY,
    "appointment_board": {"now": TODAY + DATE_SHIFT},
    "bed_occupancy_rate": SHIFTED_PERIOD | SHIFTED_TODAY,
    "bed_occupancy_series": SHIFTED_TODAY
    | {"earlier_until": date(2019, 11, 1) + DATE_SHIFT},
    "census_by_day": SHIFTED_PERIOD,
    "chronic_program_summary": SHIFTED_PERIOD,
    "daily_census": SHIFTED_PERIOD,
    "inpatient_activity_report": SHIFTED_PERIOD | SHIFTED_TODAY,
    "length_of_stay": SHIFTED_PERIOD | SHIFTED_TODAY,
    "monthly_tally_refresh": {"cut": datetime(2019, 12, 1) + DATE_SHIFT},
    "morbidity_by_day": {"months": SHIFTED_PERIOD["period"].months()},
    "morbidity_referrals": SHIFTED_PERIOD,
    "observations_during_enrollment": {},
    "open_admissions": SHIFTED_TODAY,
    "patient_profiles": SHIFTED_TODAY,
    "program_snapshot": SHIFTED_PERIOD,
    "report_bundle": SHIFTED_PERIOD,
    "sql_file_report": SHIFTED_PERIOD,
    "treatment_chart": SHIFTED_TODAY,
    "treatment_sections": SHIFTED_TODAY,
}


def moved(value):
    if isinstance(value, dict):
        return {key: moved(item) for key, item in value.items()}
    if isinstance(value, (list, tuple)):
        return [moved(item) for item in value]
    return value + DATE_SHIFT if isinstance(value, date) else value


@pytest.fixture(scope="module")
def moved_dir(sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("moved")
    for name in TABLE_SCHEMAS:
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(moved(table.to_pylist()), table.schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.mark.parametrize("name", SHIFTED_JOB_OPTIONS)
def test_date_shift_changes_only_output_dates(spark, sample_dir, moved_dir, name):
    job = get_all_jobs()[name]
    assert_same_rows(
        job(spark, moved_dir, **SHIFTED_JOB_OPTIONS[name]).collect(),
        moved(job(spark, sample_dir).collect()),
    )
