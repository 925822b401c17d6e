"""Tests for listing and count report options against hand-calculated results."""

from datetime import date

import pytest

from tests.compare import get_single_row, rows
from tests.hospital import JANUARY
from wardbook.clinical.details import Details, EncounterFilter
from wardbook.clinical.observations import make_fields
from wardbook.functions.labels import Band
from wardbook.reports.diagnostics.laboratory import (
    list_lab_orders,
    list_patients_with_results,
)
from wardbook.reports.diagnostics.orders import resolve_revision_chains
from wardbook.reports.forms.audit import EntryRule, audit_forms
from wardbook.reports.forms.listings import list_forms, list_template_encounters
from wardbook.reports.forms.trees import flatten_trees
from wardbook.reports.forms.typed import FieldWithDefault, read_with_defaults
from wardbook.reports.observations.counts import (
    AnswerCountSpec,
    blood_pressure_crosstab,
    count_answers,
    count_by_range,
)
from wardbook.reports.observations.listings import (
    ObservationFilter,
    encounter_observation_sheet,
    list_observations,
)
from wardbook.reports.programs.enrollments import (
    AttributeRule,
    audit_attributes,
    list_enrollments,
    program_gender_crosstab,
    snapshot_patients,
)
from wardbook.reports.visits.listings import list_visits


def test_list_visits_filters_by_start_date_stop_date_or_type(hospital):
    started_id = hospital.visit(1, "Eye", "2019-01-31", date_stopped="2019-02-01")
    stopped_id = hospital.visit(1, "OPD", "2018-12-31", date_stopped="2019-01-01")
    records = hospital.records()
    assert rows(list_visits(records, JANUARY), "visit_id") == [(started_id,)]
    assert rows(list_visits(records, JANUARY, dated_by="stop"), "visit_id") == [
        (stopped_id,)
    ]
    assert list_visits(records, JANUARY, visit_types=["OPD"]).isEmpty()
    assert list_visits(records, JANUARY, visit_types="Eye").count() == 1


def test_details_use_primary_entries_without_duplicating_rows(hospital):
    names = [
        {"given_name": "Gone", "preferred": True, "voided": True},
        {"given_name": "First", "family_name": "Entry"},
        {"given_name": "Liked", "preferred": True},
    ]
    addresses = [
        {"city_village": "Old", "voided": True},
        {"address3": "Hill"},
        {"city_village": "Other"},
    ]
    hospital.visit(hospital.person(names=names, addresses=addresses, identifiers=[]))
    details = Details(
        patient=["identifier", "patient_name", "address3", "city_village"],
        exclude=["date_stopped"],
    )
    visits_df = list_visits(hospital.records(), JANUARY, details=details)
    assert rows(visits_df, *details.patient) == [(None, "Liked ", "Hill", None)]
    assert "date_stopped" not in visits_df.columns


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, ["5.00", "50.00", "True", "loose"]),
        ({"selection": ObservationFilter(values=["..10", "true"])}, ["5.00", "True"]),
        ({"selection": ObservationFilter(questions=["PULSE"])}, ["5.00", "50.00"]),
        ({"selection": ObservationFilter(classes=["Finding"])}, ["True"]),
        ({"setting": EncounterFilter(visit_types=["IPD"])}, ["50.00"]),
        ({"setting": EncounterFilter(location_tags=["Outreach"])}, ["5.00", "True"]),
        ({"setting": EncounterFilter(programs=["TB Program"])}, ["50.00"]),
    ],
)
def test_observation_filters(hospital, options, expected):
    hospital.concept("Smoker", class_name="Finding")
    outreach_encounter_id = hospital.contact(
        location_id=hospital.location("Village post", tags=["Outreach"])
    )
    hospital.obs(outreach_encounter_id, "Pulse", 5)
    hospital.obs(outreach_encounter_id, "Smoker", answer="True")
    hospital.obs(None, "Note", "loose")
    enrolled_patient_id = hospital.person()
    hospital.enrollment(enrolled_patient_id, "TB Program", "2018-01-01")
    hospital.enrollment(enrolled_patient_id, "TB Program", "2018-02-01")
    hospital.obs(hospital.contact(enrolled_patient_id, "IPD"), "Pulse", 50)
    assert rows(list_observations(hospital.records(), JANUARY, **options), "value") == [
        (value,) for value in expected
    ]


def test_observation_sheet_output_has_one_column_per_question(hospital, tmp_path):
    hospital.concept("Respiratory rate", short_name="R.R.")
    first_encounter_id = hospital.contact()
    second_encounter_id = hospital.contact()
    hospital.obs(first_encounter_id, "Respiratory rate", 18)
    hospital.obs(first_encounter_id, "Respiratory rate", 12)
    hospital.obs(second_encounter_id, "Brand new question", 100)
    encounter_observation_sheet(hospital.spark, hospital.data_dir(), output=tmp_path)

    sheet_df = hospital.spark.read.parquet(str(tmp_path))
    assert sheet_df.columns[4:] == ["Brand new question", "R.R."]
    assert [row[4:] for row in rows(sheet_df)] == [
        (None, "18.00,12.00"),
        ("100.00", None),
    ]


def test_crosstab_output_has_one_column_per_distinct_reading(hospital, tmp_path):
    for gender, systolic in (("F", 120), ("F", 120), ("M", 130)):
        hospital.obs(
            hospital.contact(hospital.person(gender=gender), "IPD"),
            "Systolic",
            systolic,
        )
    blood_pressure_crosstab(hospital.spark, hospital.data_dir(), output=tmp_path)

    crosstab_df = hospital.spark.read.parquet(str(tmp_path))
    assert crosstab_df.columns == ["gender", "Systolic / 120.00", "Systolic / 130.00"]
    assert rows(crosstab_df) == [("F", 2, None), ("M", None, 1)]


@pytest.mark.parametrize(
    ("options", "adult_total"),
    [({}, 3), ({"once_per_patient": True}, 1), ({"closed_visits_only": True}, 2)],
)
def test_counts_answers_by_age_band(hospital, options, adult_total):
    adult_id = hospital.person()
    child_id = hospital.person(birthdate="2015-01-01")
    for patient_id, stopped in (
        (adult_id, None),
        (adult_id, "2019-01-11"),
        (adult_id, "2019-01-11"),
        (child_id, "2019-01-11"),
    ):
        hospital.obs(
            hospital.encounter(hospital.visit(patient_id, date_stopped=stopped)),
            "Cough",
            answer="Yes",
        )
    age_bands = [Band("child", 0, 18), Band("adult", 18)]
    counts_df = count_answers(
        hospital.records(),
        JANUARY,
        counts=[AnswerCountSpec(["Cough"], **options)],
        ages=age_bands,
    )
    assert rows(counts_df, "age_group", "total") == [
        ("adult", adult_total),
        ("child", 1),
    ]


def test_count_by_range_counts_readings_or_distinct_patients(hospital):
    encounter_id = hospital.contact()
    hospital.obs(encounter_id, "Sugar", 90)
    hospital.obs(encounter_id, "Sugar", 95, at="2019-01-20")
    options = {
        "questions": ["Sugar"],
        "values": [Band("ok", 0, 100), Band("high", 100)],
        "ages": [Band("any", 0)],
    }
    records = hospital.records()
    assert rows(count_by_range(records, JANUARY, **options)) == [
        ("high", "any", 0),
        ("ok", "any", 2),
    ]
    assert rows(
        count_by_range(records, JANUARY, once_per_patient=True, **options), "patients"
    ) == [(0,), (1,)]


def test_lab_orders_without_a_result_are_listed_unless_values_are_filtered(hospital):
    encounter_id = hospital.contact()
    pending_id, low_id, referred_id, corrected_id = (
        hospital.order(encounter_id, "Hb", "Lab Order") for _ in range(4)
    )
    hospital.result("Hb", "8", order_id=low_id)
    hospital.result("Hb", " 12.5", order_id=referred_id, referred_out=True)
    result_id = hospital.result("Hb", "13", order_id=corrected_id)
    hospital.result(
        "Hb", "clotted", saved="2019-01-11", order_id=corrected_id, result_id=result_id
    )
    records = hospital.records()

    def get_order_ids(**options):
        return [
            order_id
            for (order_id,) in rows(
                list_lab_orders(records, JANUARY, **options), "order_id"
            )
        ]

    assert get_order_ids() == [pending_id, low_id, referred_id, corrected_id]
    assert get_order_ids(referred_out=False) == [pending_id, low_id, corrected_id]
    assert get_order_ids(values=["10..100"]) == [referred_id]
    assert get_order_ids(values=["clotted"]) == [corrected_id]


def test_filters_lab_results_by_outcome(hospital):
    for abnormal in (True, False, None):
        hospital.result("MCH", "27", abnormal=abnormal)
    results_df = list_patients_with_results(
        hospital.records(), JANUARY, outcomes=["abnormal"]
    )
    assert rows(results_df, "result_id", "outcome") == [(1, "abnormal")]


def test_list_forms_respects_depth_limit_and_skips_voided_parents(hospital):
    encounter_id = hospital.contact()
    form_id = parent_id = hospital.obs(encounter_id, "Vitals")
    for level in range(1, 5):
        hospital.obs(encounter_id, "Pulse", level, group=parent_id)
        parent_id = hospital.obs(encounter_id, "Section", group=parent_id)
    hospital.obs(
        encounter_id,
        "Pulse",
        99,
        group=hospital.obs(encounter_id, "Section", group=form_id, voided=True),
    )
    empty_form_id = hospital.obs(encounter_id, "Vitals")
    records = hospital.records()

    limited_depth_df = list_forms(
        records, JANUARY, forms=["Vitals"], questions=["Pulse"], levels=3
    )
    assert rows(limited_depth_df, "form_id", "pulse") == [
        (form_id, "1.00,2.00,3.00"),
        (empty_form_id, None),
    ]
    full_depth_df = list_forms(records, JANUARY, forms=["Vitals"], questions=["Pulse"])
    assert rows(full_depth_df, "form_id", "pulse") == [
        (form_id, "1.00,2.00,3.00,4.00"),
        (empty_form_id, None),
    ]
    all_questions_df = list_forms(records, JANUARY, forms=["Vitals"], levels=1)
    assert rows(all_questions_df, "form_id", "cells") == [
        (form_id, [("Pulse", "1.00")]),
        (empty_form_id, []),
    ]


def test_filters_template_encounters_by_encounter_or_entry_date(hospital):
    backdated_encounter_id = hospital.contact(
        at="2018-12-20", date_created="2019-01-15"
    )
    hospital.obs(backdated_encounter_id, "Intake")
    records = hospital.records()
    assert list_template_encounters(records, JANUARY, template="Intake").isEmpty()
    by_entry_df = list_template_encounters(
        records, JANUARY, template="Intake", dated_by="entry"
    )
    assert rows(by_entry_df, "encounter_id") == [(backdated_encounter_id,)]


def test_defaults_apply_only_to_missing_fields(hospital):
    encounter_id = hospital.contact()
    form_id = hospital.obs(encounter_id, "Malaria")
    hospital.obs(encounter_id, "Episodes", 0, group=form_id)
    hospital.obs(encounter_id, "Bed net", answer="False", group=form_id)
    fields = {
        "episodes": FieldWithDefault("Episodes", 1),
        "net": FieldWithDefault("Bed net", True),
        "died_on": FieldWithDefault("Death Date", date(2015, 12, 1)),
        "drugs": FieldWithDefault("Drugs", ["None"]),
    }
    record = get_single_row(
        read_with_defaults(hospital.records(), form="Malaria", fields=fields)
    )
    assert list(record.values())[2:] == [0, False, date(2015, 12, 1), ["None"], 2]


@pytest.mark.parametrize(
    ("visit_types", "violations"), [((), [True, True]), (("IPD",), [False, True])]
)
def test_form_audit_flags_posture_with_zero_systolic(hospital, visit_types, violations):
    for visit_type in ("OPD", "IPD"):
        encounter_id = hospital.contact(visit_type=visit_type)
        form_id = hospital.obs(encounter_id, "Blood Pressure")
        hospital.obs(
            encounter_id,
            "Systolic",
            0,
            group=hospital.obs(encounter_id, "Systolic Data", group=form_id),
        )
        hospital.obs(encounter_id, "Posture", answer="Sitting", group=form_id)
    audit_df = audit_forms(
        hospital.records(),
        rules=[EntryRule("Posture", ["Systolic"], visit_types=visit_types)],
    )
    assert [
        violation for _, violation in rows(audit_df, "form_id", "violation")
    ] == violations


def test_orphans_are_excluded_from_trees_but_become_revision_chain_roots(hospital):
    encounter_id = hospital.contact()
    hospital.obs(
        encounter_id,
        "Leaf",
        group=hospital.obs(
            encounter_id,
            "Branch",
            group=hospital.obs(encounter_id, "Root"),
            voided=True,
        ),
    )
    hospital.obs(
        encounter_id, "Leaf", group=hospital.obs(encounter_id, "Orphan", group=999)
    )
    orphan_id = hospital.order(
        encounter_id, "Drug", "Drug Order", "REVISE", previous=999
    )
    revision_id = hospital.order(
        encounter_id, "Drug", "Drug Order", "REVISE", previous=orphan_id
    )
    hospital.order(
        encounter_id,
        "Drug",
        "Drug Order",
        "DISCONTINUE",
        previous=revision_id,
        voided=True,
    )
    records = hospital.records()

    assert rows(flatten_trees(records), "depth", "path", "effective") == [
        (0, "Root", True),
        (1, "Root > Branch", False),
        (2, "Root > Branch > Leaf", False),
    ]
    assert rows(resolve_revision_chains(records)) == [
        (orphan_id, 1, "Drug Order", 3, 2, revision_id, "REVISE")
    ]


def test_list_enrollments_returns_only_current_state(hospital):
    history = [
        {"state": "Withdrawn", "start_date": "2019-01-09", "voided": True},
        {"state": "Treated", "start_date": "2019-01-05"},
        {"state": "Undated"},
        {"state": "Finished", "start_date": "2019-01-08", "end_date": "2019-01-09"},
    ]
    hospital.enrollment(
        1,
        "TB Program",
        "2018-12-01",
        states=history,
        attributes=[{"name": "Stage", "value": "II"}],
    )
    hospital.enrollment(2, "TB Program", "2019-01-02", states=history[3:])
    records = hospital.records()

    enrollments_df = list_enrollments(records, JANUARY, attributes=["Stage"])
    assert rows(enrollments_df, "patient_id", "entry_no", "state", "stage") == [
        (1, 2, "Treated", "II"),
        (2, 0, None, None),
    ]
    assert rows(list_enrollments(records, JANUARY, new_only=True), "patient_id") == [
        (2,)
    ]


def test_program_gender_crosstab_without_totals(hospital):
    hospital.enrollment(hospital.person(), "TB Program", "2019-01-02")
    crosstab_df = program_gender_crosstab(
        hospital.spark, hospital.data_dir(), total_row=False, total_column=False
    )
    assert get_single_row(crosstab_df) == {
        "is_total": False,
        "gender": "F",
        "tb_program": 1,
        "hiv_program": 0,
    }


@pytest.mark.parametrize(("only_while_enrolled", "pulse"), [(False, 90), (True, 70)])
def test_snapshot_can_be_restricted_to_enrollment_period(
    hospital, only_while_enrolled, pulse
):
    encounter_id = hospital.contact()
    hospital.enrollment(1, "TB Program", "2019-01-01", "2019-01-15")
    hospital.obs(encounter_id, "Pulse", 70, at="2019-01-15")
    hospital.obs(encounter_id, "Pulse", 90, at="2019-01-15 00:01")
    options = {"program": "TB Program", "in_period": make_fields(["Pulse"]), "ever": {}}
    snapshot_df = snapshot_patients(
        hospital.records(), JANUARY, only_while_enrolled=only_while_enrolled, **options
    )
    assert rows(snapshot_df) == [(1, pulse)]


def test_required_attribute_is_not_reported_missing_in_excluded_programs(hospital):
    hospital.enrollment(
        1,
        "TB Program",
        None,
        attributes=[{"name": "Card", "value": "7"}, {"name": "Card", "value": " "}],
    )
    hospital.enrollment(2, "Nutrition", None)
    hospital.enrollment(
        3, "Nutrition", None, attributes=[{"name": "Card", "value": "8"}]
    )
    audit_df = audit_attributes(
        hospital.records(),
        rules=[AttributeRule("Card", required=True, excluded_from=["Nutrition"])],
    )
    assert rows(audit_df, "patient_id", "finding") == [(1, "missing"), (3, "excluded")]
