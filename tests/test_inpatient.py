"""Tests for inpatient reports against hand-calculated results."""

from datetime import date, time

import pytest

from tests.compare import get_single_row, rows
from tests.hospital import JANUARY
from wardbook import Period, Records
from wardbook.clinical.beds import get_bed_spells
from wardbook.defaults import REPORTING_YEAR
from wardbook.reports.inpatient import activity, census, occupancy, stays, worklist


def add_admission(
    hospital, admitted_at, discharged_at=None, patient=None, **admission_fields
):
    visit_id = hospital.visit(patient or hospital.person(), "IPD", admitted_at)
    hospital.encounter(visit_id, "ADMISSION", admitted_at, **admission_fields)
    if discharged_at:
        hospital.encounter(visit_id, "DISCHARGE", discharged_at)
    return visit_id


def add_bed_stay(hospital, started, stopped=None):
    add_admission(
        hospital,
        started,
        bed_stays=[{"bed_id": 1, "date_started": started, "date_stopped": stopped}],
    )


def add_beds(hospital, count, tags=()):
    beds = [
        {
            "bed_id": bed_id,
            "bed_number": f"B{bed_id}",
            "tags": list(tags) if bed_id == 1 else [],
        }
        for bed_id in range(1, count + 1)
    ]
    hospital.location(
        "Room", parent_location=hospital.location("General Ward"), beds=beds
    )


def test_undone_discharge_counts_as_discharge_and_new_admission(hospital):
    add_admission(hospital, "2018-12-30")
    add_admission(hospital, "2018-12-28", "2018-12-29")
    multi_name_patient_id = hospital.person(
        names=[{"given_name": "One"}, {"given_name": "Two"}]
    )
    visit_id = add_admission(hospital, "2019-01-03", patient=multi_name_patient_id)
    void_fields = {
        "voided": True,
        "void_reason": "Undo Discharge",
        "date_voided": "2019-01-06",
    }
    hospital.encounter(visit_id, "DISCHARGE", "2019-01-05", **void_fields)

    assert get_single_row(census.take_census(hospital.records(), JANUARY)) == {
        "previous": 1,
        "admission": 2,
        "refer_in": 0,
        "discharge": 1,
        "refer_out": 0,
        "death": 0,
        "total": 2,
    }


def test_daily_census_carries_totals_forward_on_consistent_data(hospital):
    patient = hospital.person()
    add_admission(hospital, "2018-12-20", "2019-01-02 10:00", patient)
    add_admission(hospital, "2019-01-02 15:00", "2019-01-09", patient)
    add_admission(hospital, "2019-01-05 08:00", "2019-01-05 17:00")
    add_admission(hospital, "2019-01-07")

    daily_rows = rows(
        census.compute_daily_census(
            hospital.records(), Period("2018-12-25", "2019-01-12")
        )
    )
    assert [row[-1] for row in daily_rows[:-1]] == [row[1] for row in daily_rows[1:]]
    assert [row[1] for row in daily_rows] == [1] * 14 + [2, 2, 1, 1, 1]


def test_discharge_at_admission_timestamp_leaves_admission_open(hospital):
    add_beds(hospital, 2)
    bed_stays = [
        {"bed_id": 1, "date_started": None},
        {"bed_id": 2, "date_started": "2019-01-05 08:00"},
    ]
    add_admission(hospital, "2019-01-05 08:00", "2019-01-05 08:00", bed_stays=bed_stays)
    add_admission(hospital, "2019-01-05 08:00", "2019-01-05 08:01")
    open_admissions_df = census.list_open_admissions(
        hospital.records(), date(2019, 1, 6)
    )
    assert rows(open_admissions_df, "patient_id", "bed_number", "ward") == [
        (1, "B2", "General Ward")
    ]


def test_census_rerun_overwrites_only_requested_dates(hospital, tmp_path):
    add_admission(hospital, "2019-01-02")
    census.census_by_day(
        hospital.spark,
        hospital.data_dir(),
        Period("2019-01-01", "2019-01-04"),
        tmp_path,
    )
    add_admission(hospital, "2019-01-01")
    census.census_by_day(
        hospital.spark,
        hospital.data_dir(),
        Period("2019-01-03", "2019-01-05"),
        tmp_path,
    )

    stored_df = census.census_table(hospital.spark, tmp_path).read()
    assert [total for _, total in rows(stored_df, "census_date", "total")] == [
        0,
        1,
        2,
        2,
        2,
    ]


@pytest.mark.parametrize(
    ("options", "expected"),
    [({}, (1, 1)), ({"corrected": True}, (1, 2)), ({"cutoff": time(11, 30)}, (3, 0))],
)
def test_discharge_counts_at_cutoff_boundary(hospital, options, expected):
    for discharge_time in ("10:59:59", "11:00:00", "11:00:00.000001"):
        add_admission(hospital, "2019-01-01", f"2019-01-05 {discharge_time}")
    assert rows(
        census.count_discharges_by_time(hospital.records(), JANUARY, **options)
    ) == [expected]


def test_stay_days_counts_nights_and_same_day_discharge_counts_as_one(hospital):
    add_bed_stay(hospital, "2019-01-01 08:00", "2019-01-01 18:00")
    add_bed_stay(hospital, "2019-01-01 23:59", "2019-01-02 00:01")
    add_bed_stay(hospital, "2019-01-20 08:00")
    spells_df = occupancy.list_spells(
        hospital.records(), JANUARY, today=date(2019, 1, 20)
    )
    assert rows(spells_df, "patient_id", "stay_days", "nationality") == [
        (1, 1, "B"),
        (2, 1, "B"),
        (3, 0, "B"),
    ]


@pytest.mark.parametrize(
    ("corrected", "days", "period_days"), [(False, 15 + 11, 30), (True, 15 + 2 + 2, 31)]
)
def test_occupancy_of_period(hospital, corrected, days, period_days):
    add_beds(hospital, 2)
    add_bed_stay(hospital, "2019-01-01", "2019-01-16")
    add_bed_stay(hospital, "2019-01-30", "2019-02-10")
    add_bed_stay(hospital, "2018-12-20", "2019-01-03")
    occupancy_df = occupancy.occupancy_of_period(
        hospital.records(), JANUARY, corrected=corrected
    )
    assert rows(occupancy_df) == [
        (days, 2, period_days, pytest.approx(100 * days / (2 * period_days)))
    ]


def test_occupancy_series_has_null_bed_days_without_lost_tag_unless_corrected(hospital):
    add_beds(hospital, 10)
    hospital.visit(hospital.person(), "IPD", "2020-01-01", date_stopped="2020-01-03")
    records = hospital.records()
    assert rows(occupancy.occupancy_over_time(records)) == [
        (date(2020, 1, 1), 2, None, None)
    ]
    assert rows(occupancy.occupancy_over_time(records, corrected=True)) == [
        (date(2020, 1, 1), 2, 30, pytest.approx(200 / 30))
    ]


def test_weekly_occupancy_with_custom_visit_type_tag_and_capacity(hospital):
    add_beds(
        hospital,
        10,
        [
            {
                "name": "Broken",
                "date_created": "2019-01-05",
                "date_stopped": "2019-01-08",
            }
        ],
    )
    hospital.visit(
        hospital.person(), "Maternity", "2019-01-05", date_stopped="2019-01-09"
    )
    options = {
        "visit_type": "Maternity",
        "lost_tag": "Broken",
        "earlier_beds": 4,
        "earlier_until": date(2019, 1, 6),
    }
    weekly_df = occupancy.occupancy_over_time(
        hospital.records(), grain="week", **options
    )
    assert rows(weekly_df, "week", "inpatient_days", "bed_days") == [
        (date(2018, 12, 31), 2, 3 + 3),
        (date(2019, 1, 7), 2, 9 + 10 + 10),
    ]


def test_delivery_counts_at_age_band_boundaries(hospital):
    for age_days in (5113, 5114, 6940, 6941, 17898):
        mother_id = hospital.person(
            birthdate=date.fromordinal(date(2019, 1, 10).toordinal() - age_days)
        )
        hospital.obs(hospital.contact(mother_id), "Immediate post partum record")
    assert rows(activity.count_deliveries(hospital.records(), JANUARY)) == [(2, 1, 0)]


@pytest.mark.parametrize(("corrected", "injections"), [(False, 3), (True, 1)])
def test_counts_tetanus_injections_from_notes(hospital, corrected, injections):
    hospital.obs(hospital.contact(at="2018-05-01"), "Consultation Note", "inj. td")
    for question in ("Consultation Note", "Other Notes"):
        hospital.obs(
            hospital.encounter(add_admission(hospital, "2019-01-05")),
            question,
            "gave Inj TD",
        )
    case_counts_df = activity.count_cases(
        hospital.records(), JANUARY, corrected=corrected
    )
    assert dict(rows(case_counts_df, "line_no", "total"))[8] == injections


def test_inpatient_activity_report_matches_source_reports(spark, scrambled_dir):
    records = Records(spark, scrambled_dir)
    census_row = get_single_row(census.take_census(records, REPORTING_YEAR))
    expected = dict(
        rows(activity.count_cases(records, REPORTING_YEAR), "line_no", "total")
    )
    expected |= {
        1: census_row["admission"],
        2: census_row["refer_in"],
        3: census_row["refer_out"],
        5: census_row["death"],
    }
    expected[9] = sum(
        days
        for (days,) in rows(
            get_bed_spells(records, REPORTING_YEAR, date(2020, 1, 15)), "stay_days"
        )
    )

    assert rows(
        activity.inpatient_activity_report(spark, scrambled_dir), "line_no", "total"
    ) == sorted(expected.items())
    assert sorted(expected) == list(range(1, 13))


def test_worklist_in_default_and_corrected_modes(hospital):
    patient = hospital.person(
        gender="O", names=[{"given_name": "Ana", "family_name": "Lee"}]
    )
    for note in ("first", "second"):
        encounter_id = hospital.contact(patient)
        group_id = hospital.obs(encounter_id, "Disposition Set")
        hospital.obs(
            encounter_id, "Disposition", answer="Admit Patient", group=group_id
        )
        hospital.obs(encounter_id, "Disposition Note", note, group=group_id)
    records = hospital.records()
    columns = ("name", "gender", "notes", "ward")

    default_df = worklist.reconcile_admissions(records, JANUARY)
    assert rows(default_df, *columns) == [
        ("AnaLee", "Male", "first", None),
        ("AnaLee", "Male", "second", None),
    ]
    assert rows(
        worklist.reconcile_admissions(records, JANUARY, corrected=True), *columns
    ) == [("Ana Lee", "Other", "second", None)]


def test_list_inpatients_filters_by_admission_or_discharge_date(hospital):
    admitted_id = add_admission(hospital, "2019-01-30", "2019-02-02")
    discharged_id = add_admission(hospital, "2018-12-30", "2019-01-02")
    records = hospital.records()
    assert rows(
        stays.list_inpatients(records, JANUARY, dated_by="admission"), "visit_id"
    ) == [(admitted_id,)]
    assert rows(
        stays.list_inpatients(records, JANUARY, dated_by="discharge"), "visit_id"
    ) == [(discharged_id,)]


@pytest.mark.parametrize(
    ("first", "last", "tests"),
    [(1, 1, ["A", "A2", "D"]), (2, 0, ["A", "A2", "B"]), (0, 0, [])],
)
def test_stay_summary_lists_lab_tests_from_first_and_last_accessions(
    hospital, first, last, tests
):
    visit_id = add_admission(hospital, "2019-01-01")
    for accession_id, lab_test in [(1, "A"), (1, "A2"), (2, "B"), (3, "C"), (4, "D")]:
        hospital.result(lab_test, "1", visit_id=visit_id, accession_id=accession_id)
    summary = get_single_row(
        stays.summarize_stays(
            hospital.records(), first_accessions=first, last_accessions=last
        )
    )
    assert (summary["lab_tests"], summary["drugs"], summary["diagnoses"]) == (
        tests,
        [],
        [],
    )
