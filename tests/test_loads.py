"""Tests for extract loads and incremental refreshes of answer counts."""

import json
import shutil
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_statement, assert_same_rows, rows
from tests.hospital import JANUARY
from tests.interruptions import Interrupted, fail_before_commit
from tests.physical_plans import collect_task_metrics
from wardbook import Period, Records
from wardbook.loads.extracts import clinical_extract_load, quarantine_table
from wardbook.loads.tally import IncrementalAnswerCounts, monthly_tally_refresh
from wardbook.sources.records import get_monthly_table
from wardbook.sources.schemas import SchemaError


def test_interrupted_load_can_be_retried(spark, small_dir, tmp_path):
    with fail_before_commit(after=3), pytest.raises(Interrupted):
        clinical_extract_load(spark, small_dir, output=tmp_path)
    assert_matches_statement(
        clinical_extract_load(spark, small_dir, output=tmp_path),
        clinical_extract_load,
        small_dir,
    )

    stored_df = Records(spark, tmp_path).visit.union(
        quarantine_table(spark, tmp_path, "visit").read().drop("outcome")
    )
    assert_same_rows(stored_df.collect(), Records(spark, small_dir).visit.collect())


def test_month_reload_releases_fixed_rows_from_quarantine_and_preserves_other_months(
    hospital, tmp_path
):
    hospital.visit(1, started="2019-01-05")
    hospital.visit(1, started="2019-02-05")
    clinical_extract_load(hospital.spark, hospital.data_dir(), output=tmp_path)
    hospital.person()
    summary_df = clinical_extract_load(
        hospital.spark, hospital.data_dir(), JANUARY, tmp_path
    )
    assert rows(summary_df, "month", "outcome") == [
        (date(2019, 1, 1), "loaded"),
        (date(2019, 2, 1), "unknown_patient"),
    ]


def test_reading_loaded_table_prunes_partitions_outside_period(hospital, tmp_path):
    for month in (1, 2, 3):
        hospital.visit(hospital.person(), started=f"2019-0{month}-15")
    clinical_extract_load(hospital.spark, hospital.data_dir(), output=tmp_path)
    visits_df = Records(hospital.spark, tmp_path).dated(
        "visit", Period("2019-02-10", "2019-02-20")
    )
    assert visits_df.count() == 1
    assert ["filed_month=2019-02-01" in file for file in visits_df.inputFiles()] == [
        True
    ]


def test_loaded_tables_take_precedence_over_extracts(hospital, tmp_path):
    hospital.visit(hospital.person())
    hospital.visit(999)
    extract_dir = hospital.data_dir()
    clinical_extract_load(hospital.spark, extract_dir, output=tmp_path)

    records = Records(hospital.spark, [tmp_path, extract_dir])
    assert (records.visit.count(), records.person.count()) == (1, 1)
    with pytest.raises(FileNotFoundError, match="no person table"):
        Records(hospital.spark, tmp_path).table("person")


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda visits: visits.drop_columns("voided"), "voided is missing"),
        (
            lambda visits: visits.set_column(
                0, "visit_id", visits[0].cast(pa.string())
            ),
            "visit_id is string, not bigint",
        ),
    ],
)
def test_load_rejects_invalid_schema_before_writing(
    hospital, tmp_path, damage, complaint
):
    data_dir = hospital.data_dir()
    pq.write_table(
        damage(pq.read_table(f"{data_dir}/visit.parquet")), f"{data_dir}/visit.parquet"
    )
    with pytest.raises(SchemaError, match=complaint):
        clinical_extract_load(hospital.spark, data_dir, output=tmp_path)
    assert not list(tmp_path.iterdir())


def test_load_rejects_extract_if_any_file_lacks_required_column(hospital, tmp_path):
    hospital.visit(hospital.person())
    for file in Path(hospital.data_dir()).iterdir():
        (tmp_path / file.name).mkdir()
        shutil.copy(file, tmp_path / file.name / "first.parquet")
    visits = pq.read_table(tmp_path / "visit.parquet")
    pq.write_table(
        visits.drop_columns("date_started"),
        tmp_path / "visit.parquet" / "second.parquet",
    )
    with pytest.raises(SchemaError, match="date_started is missing in some rows"):
        clinical_extract_load(hospital.spark, tmp_path)


@pytest.mark.parametrize("period", [None, JANUARY])
@pytest.mark.parametrize("column", ["person_id", "obs_datetime", "date_created"])
def test_load_rejects_null_required_values_in_any_month_before_writing(
    hospital, tmp_path, column, period
):
    encounter_id = hospital.contact()
    hospital.obs(encounter_id, "Pulse", 70)
    hospital.obs(encounter_id, "Pulse", 71, at="2019-03-01", **{column: None})
    with pytest.raises(SchemaError, match=f"obs: {column} is missing in some rows"):
        clinical_extract_load(hospital.spark, hospital.data_dir(), period, tmp_path)
    assert not list(tmp_path.iterdir())


def test_full_load_scans_fact_table_once_to_validate_and_once_to_write(hospital):
    encounter_id, obs_count = hospital.contact(), 1000
    for _ in range(obs_count):
        hospital.obs(encounter_id, "Pulse", 70)
    _, records_read = collect_task_metrics(
        hospital.spark, lambda: hospital.run("clinical_extract_load"), "Records Read"
    )
    assert sum(records_read) // obs_count == 2


def test_load_preserves_duplicate_ids_and_null_dates_and_quarantines_invalid_rows(
    hospital, tmp_path
):
    newborn_id = hospital.person(birthdate="2019-01-05")
    no_birthdate_id = hospital.person(birthdate=None)
    for _ in range(2):
        hospital.visit(no_birthdate_id, visit_id=1)
        hospital.visit(newborn_id, started="2018-12-31", visit_id=2)
    hospital.visit(newborn_id, date_stopped="2019-01-09", visit_id=3)
    hospital.visit(999, visit_id=4)
    hospital.run("clinical_extract_load", output=tmp_path)

    quarantined_df = quarantine_table(hospital.spark, tmp_path, "visit").read()
    expected_outcomes = [
        (2, "before_birth"),
        (2, "before_birth"),
        (3, "ends_before_start"),
        (4, "unknown_patient"),
    ]
    assert rows(quarantined_df, "visit_id", "outcome") == expected_outcomes
    loaded_df = hospital.spark.read.parquet(str(tmp_path / "visit")).drop(
        "filed_month", "version"
    )
    assert rows(loaded_df, "visit_id") == [(1,), (1,)]
    assert_same_rows(
        loaded_df.union(quarantined_df.drop("outcome")).collect(),
        hospital.records().visit.collect(),
    )
    assert quarantine_table(hospital.spark, tmp_path, "obs").read().isEmpty()


def test_staging_copy_of_quarantined_rows_is_listed_as_superseded(hospital, tmp_path):
    hospital.visit(hospital.person())
    orphan_visit_id = hospital.visit(999)
    hospital.run("clinical_extract_load", output=tmp_path)
    (superseded_path,) = get_monthly_table(
        hospital.spark, tmp_path, "visit"
    ).superseded()
    assert rows(hospital.spark.read.parquet(superseded_path), "visit_id") == [
        (orphan_visit_id,)
    ]


def test_incremental_refreshes_apply_late_arriving_and_voided_rows(hospital, tmp_path):
    def add_answer(obs_date, date_created=None):
        return hospital.obs(
            None,
            "Smoker",
            answer="Yes",
            at=obs_date,
            date_created=date_created or obs_date,
        )

    def refresh_and_get_counts():
        answer_counts.refresh(hospital.records().obs)
        return {
            month.month: answers
            for month, answers in rows(answer_counts.table.read(), "month", "answers")
        }

    add_answer("2019-01-05")
    erroneous_obs_id = add_answer("2019-02-05")
    answer_counts = IncrementalAnswerCounts(hospital.spark, tmp_path)
    answer_counts.start(hospital.records().obs, datetime(2019, 4, 1))
    january_paths = answer_counts.table.folders(["2019-01-01"])

    hospital.row("obs", erroneous_obs_id).update(voided=True, date_voided="2019-04-01")
    late_obs_id = add_answer("2019-03-05", date_created="2019-04-02")
    assert refresh_and_get_counts() == refresh_and_get_counts() == {1: 1, 3: 1}

    hospital.row("obs", late_obs_id).update(voided=True, date_voided="2019-04-03")
    add_answer("2019-02-06", date_created="2019-04-03")
    assert refresh_and_get_counts() == {1: 1, 2: 1}
    assert answer_counts.table.folders(["2019-01-01"]) == january_paths


def test_future_dated_row_does_not_mask_later_changes_with_extract_time(
    hospital, tmp_path
):
    hospital.obs(None, "Smoker", answer="Yes", date_created="2091-01-05")
    monthly_tally_refresh(
        hospital.spark, hospital.data_dir(), tmp_path, until=datetime(2020, 1, 1)
    )
    hospital.obs(None, "Smoker", answer="Yes", date_created="2020-01-05")
    counts_df = monthly_tally_refresh(
        hospital.spark, hospital.data_dir(), tmp_path, until=datetime(2020, 2, 1)
    )
    assert rows(counts_df, "count_before", "count_after") == [(0, 1)]


def test_future_dated_row_does_not_mask_later_changes_without_extract_time(
    hospital, tmp_path
):
    for total, date_created in enumerate(
        ("2091-01-05", "2020-01-05", "2020-01-06"), start=1
    ):
        hospital.obs(None, "Smoker", answer="Yes", date_created=date_created)
        counts_df = monthly_tally_refresh(hospital.spark, hospital.data_dir(), tmp_path)
        assert rows(counts_df, "count_before", "count_after") == [(total - 1, total)]


def test_retrying_interrupted_refresh_is_idempotent(spark, sample_dir, tmp_path):
    with fail_before_commit(after=1), pytest.raises(Interrupted):
        monthly_tally_refresh(spark, sample_dir, tmp_path)
    assert_matches_statement(
        monthly_tally_refresh(spark, sample_dir, tmp_path),
        monthly_tally_refresh,
        sample_dir,
    )
    assert (
        monthly_tally_refresh(spark, sample_dir, tmp_path)
        .where("count_before <> count_after")
        .isEmpty()
    )
