"""Tests with hand-computed expected rows for jobs that are otherwise only checked against reference SQL."""

from datetime import date, datetime

import pytest

from tests.compare import rows

NINE_AM = datetime(2019, 1, 10, 9)
FIRST_PATIENT = ("P1", "Test Person1", "F")


def test_active_patients(hospital):
    patient = hospital.person()
    ward = hospital.location("Ward")
    earlier = hospital.visit(patient, location_id=ward)
    later = hospital.visit(patient, started="2019-02-01")
    hospital.encounter(earlier, providers=["Ann", "Bo"])
    hospital.encounter(earlier, providers=["Ann"])
    hospital.encounter(later, providers=["Bo"], voided=True)
    hospital.visit(patient, date_stopped="2019-01-11")
    hospital.visit(hospital.person(voided=True))
    assert rows(hospital.run("active_patients").drop("identifier", "patient_name")) == [
        ("all", "", 1, 2, datetime(2019, 2, 1)),
        ("location", "Ward", 1, 1, NINE_AM),
        ("provider", "Ann", 1, 1, NINE_AM),
        ("provider", "Bo", 1, 1, NINE_AM),
    ]


def test_admission_details_use_latest_admission_and_only_later_discharges(hospital):
    readmission_visit, multi_discharge_visit = (
        hospital.visit(hospital.person(), "IPD") for _ in range(2)
    )
    hospital.encounter(readmission_visit, "ADMISSION", "2019-01-01", providers=["Ann"])
    hospital.encounter(readmission_visit, "DISCHARGE", "2019-01-03")
    hospital.encounter(
        readmission_visit,
        "ADMISSION",
        "2019-01-10",
        providers=["Bo"],
        bed_stays=[{"bed_id": 7}],
    )
    hospital.location(
        "Room",
        parent_location=hospital.location("Ward"),
        beds=[{"bed_id": 7, "bed_number": "B7"}],
    )
    hospital.encounter(multi_discharge_visit, "ADMISSION", "2019-01-10")
    for day in ("03", "10", "12", "14"):
        hospital.encounter(multi_discharge_visit, "DISCHARGE", f"2019-01-{day}")
    assert rows(hospital.run("admission_details", today=date(2019, 1, 15))) == [
        (1, readmission_visit, datetime(2019, 1, 10), None, 5, ["Bo"], "B7", "Ward"),
        (
            2,
            multi_discharge_visit,
            datetime(2019, 1, 10),
            datetime(2019, 1, 12),
            2,
            [],
            None,
            None,
        ),
    ]


def test_chief_complaints(hospital):
    contact = hospital.contact()
    coded, free_text, blank = (
        hospital.obs(contact, "Chief Complaint Data") for _ in range(3)
    )
    hospital.obs(contact, "Chief Complaint", answer="Cough", group=coded)
    hospital.obs(contact, "Chief Complaint", value_coded=999, group=coded)
    hospital.obs(contact, "Chief Complaint Duration", 3, group=coded)
    for group, text in (
        (coded, "ignored"),
        (free_text, " itch "),
        (free_text, "  "),
        (blank, ""),
    ):
        hospital.obs(contact, "Non-Coded Chief Complaint", text, group=group)
    assert rows(hospital.run("chief_complaints")) == [
        (coded, 1, NINE_AM, "Cough", True, 3),
        (free_text, 1, NINE_AM, " itch ", False, None),
    ]


def test_diagnosis_counts_deaths_and_referrals(hospital):
    woman = hospital.person(dead=True)
    man = hospital.person(gender="M")
    unknown = 99
    for patient in (woman, woman, man, unknown):
        hospital.diagnosis(hospital.contact(patient), "Malaria")
    hospital.diagnosis(hospital.contact(woman, "IPD", voided=True), "Malaria")
    hospital.diagnosis(hospital.contact(woman), "Gout", "Presumed")
    hospital.diagnosis(hospital.contact(woman, at="2018-12-31"), "Gout")
    ruled_out = hospital.diagnosis(hospital.contact(woman), "Gout")
    hospital.obs(
        None,
        "Diagnosis Status",
        answer="Ruled Out Diagnosis",
        group=ruled_out,
        at="2021-01-01",
    )
    for patient, form in (
        (woman, "Refer In Details"),
        (woman, "Refer In Details"),
        (man, "Referral Form"),
    ):
        hospital.obs(hospital.contact(patient), form)
    assert rows(hospital.run("diagnosis_count")) == [("OPD", "Malaria", 1, 1, 1, 3)]
    assert rows(hospital.run("morbidity_deaths")) == [
        ("IPD", "Malaria", 1),
        ("OPD", "Malaria", 1),
    ]
    assert rows(hospital.run("morbidity_referrals")) == [
        ("IPD", "Malaria", 0, 0),
        ("OPD", "Malaria", 1, 1),
    ]


def test_eye_clinic_summary_counts_disease_as_visit_purpose_for_unknown_person(
    hospital,
):
    hospital.concept("Cataract", member_of=["Diseases of the Eye"])
    for person in (hospital.person(), 99):
        for answer in ("Cataract", "New"):
            hospital.obs(
                None, "Eye Form, Purpose of Visit", answer=answer, person_id=person
            )
    assert rows(hospital.run("eye_clinic_summary"), "ordering", "total") == [
        (1, 1),
        (2, 1),
        (4, 0),
        (5, 2),
    ]


def test_drug_order_listing(hospital):
    contact = hospital.contact()
    hospital.prescription(
        contact,
        "Reaches in",
        "2018-06-15",
        "2019-03-01",
        date_stopped="2019-01-01",
        dose=2.5,
    )
    hospital.prescription(contact, "Endless", "2019-12-31")
    hospital.prescription(contact, "Too early", "2018-06-01", "2018-12-31")
    hospital.prescription(contact, "Never ran", "2019-05-02", "2019-05-01")
    assert rows(
        hospital.run("drug_order_listing").drop("dose_units", "route", "frequency")
    ) == [
        (
            1,
            1,
            *FIRST_PATIENT,
            28,
            "Reaches in",
            2.5,
            date(2018, 6, 15),
            date(2019, 1, 1),
        ),
        (2, 1, *FIRST_PATIENT, 29, "Endless", None, date(2019, 12, 31), None),
    ]


def test_form_builder_listing(hospital):
    visit = hospital.visit(
        hospital.person(),
        voided=True,
        attributes=[{"name": "Visit Status", "value": "OPD"}],
    )
    contact = hospital.encounter(visit, providers=["Ann"])
    for answer in ("Fever", "Cough", "Fever"):
        hospital.obs(contact, "Symptoms", answer=answer, form_name="Test Form")
    hospital.obs(contact, "Pulse", 70, form_name="Test Form")
    hospital.obs(contact, "Pain Score", 5, form_name="test form")
    hospital.obs(
        hospital.encounter(visit, voided=True), "Pulse", 80, form_name="Test Form"
    )
    assert rows(hospital.run("form_builder_listing")) == [
        (contact, 1, ["Ann"], "P1", None, "OPD", "OPD", "70.00", None, "Fever,Cough")
    ]


def test_lab_test_gender_crosstab(hospital):
    duplicate_identifier = {"identifiers": [{"identifier": "P1"}]}
    for overrides in (
        {},
        duplicate_identifier,
        {"gender": None},
        {"gender": "M", "identifiers": []},
    ):
        hospital.order(
            hospital.contact(hospital.person(**overrides)), "MCH", "Lab Order"
        )
    contact = hospital.contact()
    hospital.order(
        contact,
        "RBS",
        "Lab Order",
        "DISCONTINUE",
        hospital.order(contact, "RBS", "Lab Order"),
    )
    assert rows(hospital.run("lab_test_gender_crosstab")) == [("MCH", 1, 0, 1)]


def test_obs_counts_by_class_and_by_value(hospital):
    chest = hospital.concept("Chest", class_name="Radiology", retired=True)
    for question, value in (
        ("Chest", None),
        ("Chest", "clear"),
        ("mch", 2.005),
        ("MCH", "2.01"),
        ("MCH", None),
    ):
        hospital.obs(None, question, value)
    hospital.obs(None, "Posture", answer="Chest")
    hospital.obs(None, "Date of Operation", value_datetime="2018-02-03 04:05:06")
    hospital.obs(None, "Chest", voided=True)
    hospital.obs(None, "MCH", 1, at="2020-01-01")
    assert rows(hospital.run("obs_count_by_class")) == [(chest, "Chest", 2)]
    assert rows(hospital.run("obs_value_count")) == [
        ("Date of Operation", "2018-02-03 04:05:06", 1),
        ("MCH", "2.01", 2),
        ("Posture", "Chest", 1),
    ]


def test_order_fulfillment(hospital):
    contact = hospital.contact()
    done, pending, cancelled = (
        hospital.order(contact, item, "Order")
        for item in ("Dressing", "Splint", "Cast")
    )
    hospital.order(contact, "Cast", "Order", "DISCONTINUE", cancelled, voided=True)
    for order, at, voided in (
        (done, "2020-02-01", False),
        (done, "2020-01-01", False),
        (pending, "2019-02-01", True),
    ):
        hospital.obs(None, "Notes", at=at, order_id=order, voided=voided)
    assert rows(hospital.run("order_fulfillment")) == [
        (done, 1, "P1", "Order", "Dressing", NINE_AM, True, 2, datetime(2020, 1, 1)),
        (pending, 1, "P1", "Order", "Splint", NINE_AM, False, 0, None),
    ]


def test_orders_with_results(hospital):
    patient = hospital.person()
    hospital.concept("X-ray Chest", short_name="Chest")
    contacts = [hospital.contact(patient) for _ in range(5)]
    _, reported, pending = (
        hospital.order(contact, "X-ray Chest", "Radiology Order")
        for contact in contacts[:3]
    )
    for text, day in (("first", "11"), (" second ", "12"), (None, "13")):
        hospital.obs(None, "Summary", text, at=f"2019-01-{day}", order_id=reported)
    assert rows(hospital.run("orders_with_results")) == [
        (reported, 1, 2, NINE_AM, "Chest", " second ", datetime(2019, 1, 12)),
        (pending, 1, 3, NINE_AM, "Chest", None, None),
    ]


def test_patient_profiles(hospital):
    national_ids = [
        {"identifier": f"N{n}", "identifier_type": "National ID", "voided": n == 1}
        for n in (1, 2, 3)
    ]
    with_id = hospital.person(identifiers=national_ids)
    with_blank_id = hospital.person(birthdate="2000-01-16")
    hospital.person(voided=True)

    def enroll(patient, date_enrolled, **attributes):
        entries = [{"name": name, "value": value} for name, value in attributes.items()]
        hospital.enrollment(patient, "Diabetes", date_enrolled, attributes=entries)

    enroll(with_id, "2019-01-01", ID_Number="D7", Stage="II")
    enroll(with_id, None, ID_Number="old", Doctor="Ann")
    enroll(with_blank_id, "2019-01-01", ID_Number=" ", Doctor="Bo")
    assert rows(
        hospital.run("patient_profiles"),
        "preferred_identifier",
        "national_id",
        "age",
        "doctor",
        "stage",
    ) == [
        ("D7", "N2", 29, None, "II"),
        ("P2", None, 19, "Bo", None),
    ]


def test_patients_by_date_value(hospital):
    contact = hospital.contact(at="2021-01-01", voided=True)
    template = hospital.obs(contact, "Tuberculosis Outcome Template")
    child, voided_child = (
        hospital.obs(contact, "Details", group=template, voided=voided)
        for voided in (False, True)
    )
    dates = {
        "06-14 08:00": template,
        "06-14 20:00": child,
        "06-15": child,
        "07-01": voided_child,
        "08-01": None,
    }
    for ts, group in dates.items():
        hospital.obs(
            contact,
            "Tuberculosis, Treatment Completion Date",
            group=group,
            value_datetime=f"2019-{ts}",
        )
    assert rows(hospital.run("patients_by_date_value")) == [
        (1, date(2019, 6, 14), *FIRST_PATIENT, 28),
        (1, date(2019, 6, 15), *FIRST_PATIENT, 29),
    ]


def test_program_states_and_transitions(hospital):
    patient = hospital.person()
    states = [
        {"state": "Lost", "start_date": "2019-02-01", "voided": True},
        {"state": "Cured", "start_date": "2019-07-01"},
        {"state": "Treated", "start_date": "2018-12-01", "end_date": "2019-01-01"},
        {"state": "Tested", "start_date": "2018-11-01", "end_date": "2018-12-31"},
        {"state": None, "start_date": "2019-03-01"},
        {"state": "Undated"},
    ]
    hospital.enrollment(
        patient, "Malaria Program", "2015-01-01", "2016-01-01", states=states
    )
    hospital.enrollment(patient, "Malaria Program", None, states=states[1:3])
    hospital.enrollment(patient, "TB Program", "2019-01-01", states=states)
    assert rows(
        hospital.run("program_patient_states"),
        "patient_program_id",
        "entry_no",
        "state",
        "age",
    ) == [
        (1, 2, "Cured", 29),
        (1, 3, "Treated", 28),
        (1, 5, None, 28),
        (2, 1, "Cured", 29),
        (2, 2, "Treated", 28),
    ]
    assert rows(hospital.run("program_state_count")) == [("Cured", 1), ("Treated", 1)]
    assert rows(hospital.run("program_transitions")) == [("Treated", "Cured", 2, 1)]


def test_registered_patients(hospital):
    addresses = [
        {"city_village": "Old", "county_district": "North"},
        {"city_village": "New", "preferred": True},
    ]
    hospital.person(date_created="2019-12-31 23:59", dead=True, addresses=addresses)
    hospital.person(
        date_created="2019-02-28", birthdate="2016-02-29", names=[], identifiers=[]
    )
    hospital.person(date_created="2019-05-05", voided=True)
    hospital.person(date_created="2020-01-01")
    assert rows(hospital.run("registered_patients")) == [
        (1, date(2019, 12, 31), *FIRST_PATIENT, date(1990, 6, 15), 29, "New", None),
        (2, date(2019, 2, 28), None, None, "F", date(2016, 2, 29), 2, None, None),
    ]


def test_specimen_flow_sheet(hospital):
    contact = hospital.contact()
    for label, timestamps in (
        ("S2", ["2019-01-01", "2019-01-05 08:00"]),
        ("S1", ["2019-01-05 17:00"]),
        ("S3", []),
    ):
        specimen = hospital.obs(contact, "Bacteriology Concept Set")
        hospital.obs(contact, "Specimen Id", label, group=specimen)
        for ts in timestamps:
            hospital.obs(
                contact, "Specimen Collection Date", group=specimen, value_datetime=ts
            )
    assert rows(hospital.run("specimen_flow_sheet")) == [
        (1, date(2019, 1, 5), 2, "S2,S1", None)
    ]


def test_visit_first_last_values(hospital):
    contact = hospital.contact()
    for question, value, day in (
        ("Weight", 62, 12),
        ("WEIGHT", 60, 11),
        ("Weight", 61, 12),
        ("Weight", None, 13),
    ):
        hospital.obs(contact, question, value, at=f"2019-01-{day}")
    hospital.obs(contact, "Height", 170)
    assert rows(hospital.run("visit_first_last_values")) == [
        (1, "Height", 1, 170, NINE_AM, 170, NINE_AM, 1),
        (1, "Weight", 1, 60, datetime(2019, 1, 11), 61, datetime(2019, 1, 12), 3),
    ]


def test_visit_register(hospital):
    patient = hospital.person(attributes=[{"name": "Child Number", "value": "C4"}])
    visit = hospital.visit(patient, started="2019-01-07 14:05:09")
    for created_at in ("2019-01-07 15:00", "2019-01-07 16:00", "2019-01-20"):
        hospital.encounter(visit, date_created=created_at)
    hospital.encounter(None, "REG", "2018-03-04")
    hospital.visit(patient)
    expected = (
        "person-1",
        "P1",
        "C4",
        "Test T Person1",
        "F",
        "Monday-07-Jan-2019 02:05:09 PM",
        "04-Mar-2018",
    )
    assert rows(hospital.run("visit_register")) == [
        ("visit-1", date(2019, 1, day), *expected) for day in (7, 20)
    ]


def test_visit_status_crosstab_writes_one_column_per_status(hospital, tmp_path):
    for status in ("Seen", "Seen", "Left"):
        attributes = [{"name": "Visit Status", "value": status}]
        hospital.visit(
            hospital.person(), date_stopped="2019-01-11", attributes=attributes
        )
    hospital.run("visit_status_crosstab", output=tmp_path)
    assert hospital.spark.read.parquet(str(tmp_path)).first().asDict() == {
        "gender": "F",
        "Left": 1,
        "Seen": 2,
    }


def test_xray_film_usage(hospital):
    for size, year in (
        ("14''X17''", "2019"),
        ("14''x17''", "2019"),
        ("10''X12''", "2020"),
        ("8''X10''", "2019"),
    ):
        hospital.obs(
            None, "Film", answer=size, at="2018-01-01", date_created=f"{year}-01-01"
        )
    assert rows(hospital.run("xray_film_usage")) == [
        (15, "14''X17''", 2),
        (19, "Total films exposed", 2),
    ]


@pytest.fixture
def laboratory(hospital):
    contact = hospital.contact()
    resulted, cancelled, pending = (
        hospital.order(contact, "MCH", "Lab Order") for _ in range(3)
    )
    for order in (resulted, cancelled):
        hospital.order(contact, "MCH", "Lab Order", "DISCONTINUE", order, voided=True)
    for value, saved_at in (
        (None, "2019-01-13"),
        ("7", "2019-01-12"),
        ("", "2019-01-11"),
    ):
        hospital.result("MCH", value, saved_at, result_id=1, order_id=resulted)
    hospital.result("MCH", "", "2019-01-11", result_id=2, order_id=pending)
    return hospital


def test_stream_lab_result_upsert(laboratory):
    assert rows(
        laboratory.run("stream_lab_result_upsert"),
        "result_id",
        "value",
        "lastupdated",
        "first_saved",
    ) == [
        (1, None, datetime(2019, 1, 13), datetime(2019, 1, 11)),
        (2, "", datetime(2019, 1, 11), datetime(2019, 1, 11)),
    ]


def test_stream_pending_lab_orders(laboratory):
    assert rows(laboratory.run("stream_pending_lab_orders")) == [
        (1, 1, NINE_AM, datetime(2019, 1, 12), "resulted"),
        (2, 1, NINE_AM, None, "cancelled"),
        (3, 1, NINE_AM, None, "pending"),
    ]


def test_stream_reportable_diagnoses(hospital):
    hospital.concept("Measles", member_of=["reportable diagnoses"])
    for person, answer, voided in ((1, "Measles", False),) * 2 + (
        (2, "Measles", False),
        (3, "Measles", True),
    ):
        hospital.obs(
            None, "Any question", answer=answer, person_id=person, voided=voided
        )
    hospital.obs(None, "Coded Diagnosis", answer="Gout")
    assert rows(hospital.run("stream_reportable_diagnoses")) == [
        (date(2019, 1, 10), "Measles", 3, 2)
    ]


def test_stream_ward_movements(hospital):
    visit = hospital.visit(hospital.person(), "IPD")
    hospital.encounter(visit, "ADMISSION", location_id=4)
    hospital.encounter(visit, "TRANSFER")
    hospital.encounter(
        visit,
        "DISCHARGE",
        voided=True,
        void_reason="Undo Discharge",
        date_voided="2019-01-12",
    )
    hospital.encounter(visit, "DISCHARGE", voided=True)
    hospital.encounter(hospital.visit(1, voided=True), "ADMISSION")
    assert rows(hospital.run("stream_ward_movements")) == [
        (date(2019, 1, 10), None, 0, 1, 1, 0),
        (date(2019, 1, 10), 4, 1, 0, 0, 0),
        (date(2019, 1, 12), None, 0, 0, 0, 1),
    ]
