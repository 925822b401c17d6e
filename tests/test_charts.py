"""Test patient charts and medication logic against hand-computed results."""

from dataclasses import replace
from datetime import date, datetime, timedelta, timezone

import pytest

from tests.compare import rows
from wardbook.charts.appointments import build_appointment_board
from wardbook.charts.flow_sheets import build_flow_sheet
from wardbook.charts.timeline import Section, build_timeline
from wardbook.charts.trends import build_series
from wardbook.charts.vaccinations import get_highest_doses, rank_doses
from wardbook.clinical.observations import make_fields
from wardbook.medication.courses import build_sections, continuous_treatments
from wardbook.medication.entry_defaults import STANDARD_DEFAULTS, fill_defaults
from wardbook.medication.listings import list_regimens
from wardbook.medication.ward_chart import build_charts


def test_dose_sequence_eleven_is_labelled_first_booster(hospital):
    encounter = hospital.contact()
    for sequence_no in (1, 11, None, 10, 2.7):
        dose = hospital.obs(encounter, "Vaccination")
        hospital.obs(encounter, "Vaccine", answer="Polio", group=dose)
        hospital.obs(encounter, "Vaccination Sequence", sequence_no, group=dose)
    records = hospital.records()
    assert rows(get_highest_doses(records), "dose_label") == [("Booster 1",)]
    assert rows(rank_doses(records), "display_rank", "sequence_no", "dose_label") == [
        (1, 11, "Booster 1"),
        (2, 10, None),
        (3, 2, "2"),
        (4, 1, "1"),
        (5, None, None),
    ]


def test_appointment_board_uses_given_time_zone_and_reference_time(hospital):
    appointment_fields = {
        "patient_id": 1,
        "kind": "Virtual",
        "status": "Scheduled",
        "end_utc": "2019-07-01 23:15",
    }
    for uuid, start in (
        ("soon", "2019-07-01 22:30"),
        ("soon", "2019-07-01 22:30"),
        ("begun", "2019-07-01 22:29"),
    ):
        hospital.add("appointment", uuid=uuid, start_utc=start, **appointment_fields)
    now = datetime(2019, 7, 1, 23, 30, tzinfo=timezone(timedelta(hours=1)))
    board_df = build_appointment_board(hospital.records(), now=now, zone="Europe/Paris")
    assert rows(board_df, "uuid", "local_date", "slot", "link", "joinable") == [
        ("begun", None, None, None, False),
        ("soon", date(2019, 7, 2), "12:30 AM - 1:15 AM", "", True),
    ]


def test_flow_sheet_aggregates_encounters_at_visit_grain(hospital):
    patient = hospital.person()
    hospital.obs(hospital.contact(patient, at="2018-01-01"), "Weight", 50)
    visit = hospital.visit(patient)
    morning_encounter = hospital.encounter(visit)
    evening_encounter = hospital.encounter(visit, at="2019-01-10 19:00")
    hospital.obs(evening_encounter, "WEIGHT", 61)
    hospital.obs(morning_encounter, "Weight", 60)
    hospital.prescription(morning_encounter, "Insulin", "2019-01-10")
    hospital.prescription(morning_encounter, "Aspirin", "2019-01-10")
    hospital.result(
        "RBS", "140", order_id=hospital.order(evening_encounter, "RBS", "Lab Order")
    )

    options = {
        "fields": make_fields(["Weight"]),
        "drugs": ["Insulin"],
        "tests": ["RBS"],
        "visits": 1,
        "grain": "visit",
    }
    flow_sheet_df = build_flow_sheet(hospital.records(), **options)
    assert rows(flow_sheet_df, "visit_id", "weight", "drugs", "rbs") == [
        (visit, 61, ["Insulin"], "140")
    ]


def test_visit_without_readings_counts_towards_series_visit_limit(hospital):
    patient = hospital.person()
    hospital.obs(hospital.contact(patient, at="2019-01-01"), "Pulse", 60)
    second_encounter = hospital.contact(patient, at="2019-01-02")
    hospital.obs(second_encounter, "Pulse", 80, at="2019-01-02 12:00")
    hospital.obs(second_encounter, "Pulse", 70)
    hospital.contact(patient, at="2019-01-03")
    assert rows(
        build_series(hospital.records(), questions=["pulse"], visits=2),
        "question",
        "readings",
    ) == [("pulse", [70, 80])]


def test_timeline_combines_order_and_form_sections(hospital):
    patient = hospital.person()
    for day in ("2019-01-01", "2019-01-02"):
        encounter = hospital.contact(patient, at=day)
        hospital.order(encounter, "Chest view", "Radiology Order")
        hospital.obs(encounter, "Pulse", 70, form_name="Triage")
        hospital.obs(encounter, "RR", 16, form_name="Triage")
    sections = [
        Section("radiology", "orders", visits=1, names=["Radiology Order"]),
        Section("form", "forms"),
    ]
    assert rows(
        build_timeline(hospital.records(), sections=sections),
        "section",
        "entry_date",
        "title",
    ) == [
        ("form", date(2019, 1, 1), "Triage"),
        ("form", date(2019, 1, 2), "Triage"),
        ("radiology", date(2019, 1, 2), "Chest view"),
    ]
    with pytest.raises(ValueError, match="unknown source"):
        build_timeline(hospital.records(), sections=[Section("x", "rumours")])


def test_ward_chart_respects_weekday_frequencies_and_stop_dates(hospital):
    monday = date(2019, 1, 7)
    encounter = hospital.encounter(hospital.visit(1, "IPD", "2019-01-06"), "ADMISSION")
    hospital.prescription(encounter, "Weekly", monday, frequency="Tuesday , Thursday")
    hospital.prescription(
        encounter, "Daily", monday, "2019-01-20", date_stopped="2019-01-08"
    )
    chart_df = build_charts(
        hospital.records(),
        weekday_frequencies=["Tuesday , Thursday"],
        today=date(2019, 1, 9),
    )
    assert [row[-1] for row in rows(chart_df, "drug_name", "chart_date", "status")] == [
        "active",
        "stopped",
        "inactive",
        "inactive",
        "active",
        "inactive",
    ]
    with pytest.raises(ValueError, match="not weekdays"):
        build_charts(hospital.records(), weekday_frequencies=["Twice a day"])


def test_courses_split_on_day_gap_or_dose_change(hospital):
    encounter = hospital.contact()
    hospital.prescription(encounter, "A", "2019-01-01", "2019-01-05")
    hospital.prescription(encounter, "A", "2019-01-06", "2019-01-07")
    hospital.prescription(encounter, "A", "2019-01-09")
    hospital.prescription(encounter, "A", "2019-06-01", "2019-06-02")
    hospital.prescription(encounter, "A", "2019-01-08", "2019-01-08", dose=2.0)
    hospital.prescription(encounter, "B", "2019-01-01")
    courses_df = continuous_treatments(hospital.spark, hospital.data_dir(), drugs=["A"])
    assert rows(courses_df, "first_order_id", "last_day", "order_count") == [
        (1, date(2019, 1, 7), 2),
        (3, None, 2),
        (5, date(2019, 1, 8), 1),
    ]


def test_enrollment_window_filters_orders_and_omits_other_active_section(hospital):
    patient = hospital.person()
    hospital.prescription(
        hospital.contact(patient, at="2018-01-01"), "Lifelong", "2018-01-01"
    )
    recent_encounter = hospital.contact(patient)
    hospital.prescription(recent_encounter, "Before", "2019-01-10", "2019-01-12")
    hospital.prescription(recent_encounter, "During", "2019-01-10", "2019-02-01")
    hospital.prescription(recent_encounter, "After", "2019-03-02")
    records = hospital.records()

    assert rows(build_sections(records, visits=1), "section", "drug_name")[:2] == [
        ("other_active", "Lifelong"),
        ("visit", "After"),
    ]
    in_window_df = build_sections(
        records, visits=1, enrolled_on=date(2019, 2, 1), completed_on=date(2019, 3, 1)
    )
    assert rows(in_window_df, "section", "drug_name") == [("visit", "During")]

    hospital.enrollment(patient, "TB Program", "2019-02-01 14:00", "2019-03-01")
    hospital.enrollment(patient, "TB Program", "2019-01-20", "2019-02-10")
    hospital.enrollment(hospital.person(), "TB Program", "2018-01-01")
    assert rows(
        build_sections(hospital.records(), visits=1, program="TB Program")
    ) == rows(in_window_df)


@pytest.mark.parametrize(
    ("active_only", "orders"), [(True, [(2,)]), (False, [(1,), (2,)])]
)
def test_regimens_are_filtered_by_drug_and_active_status(hospital, active_only, orders):
    encounter = hospital.contact()
    hospital.prescription(encounter, "A", "2019-01-01", "2019-01-09")
    hospital.prescription(encounter, "A", "2019-01-01", "2019-01-10")
    hospital.prescription(encounter, "B", "2019-01-01")
    regimens_df = list_regimens(
        hospital.records(),
        drugs=["a"],
        active_only=active_only,
        today=date(2019, 1, 10),
    )
    assert rows(regimens_df, "order_id") == orders


def test_fill_defaults_replaces_only_nulls_and_is_idempotent(spark):
    drugs_df = spark.createDataFrame(
        [
            ("Syrup", 1 / 7, None, "", None, None),
            ("syrup", 1 / 30, None, None, None, "At night"),
        ],
        "form string, doses_per_day double,"
        " dose_units string, route string, duration_unit string, instructions string",
    )
    filled_df = fill_defaults(
        drugs_df, replace(STANDARD_DEFAULTS, instructions="With food")
    )
    assert [row[2:] for row in rows(filled_df)] == [
        ("ml", "", "Week(s)", "With food"),
        (None, None, "Month(s)", "At night"),
    ]
    assert rows(fill_defaults(filled_df)) == rows(filled_df)
