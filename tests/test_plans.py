"""Tests for SQL file reports, the report catalog, the report queue, bundles and the CLI."""

import json
from datetime import date, time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import ParseException

from tests.compare import assert_same_rows, comparable, get_single_row, rows, run_duckdb
from tests.hospital import JANUARY
from tests.interruptions import Interrupted, fail_before_commit
from wardbook import Records
from wardbook.cli import main, parse_option
from wardbook.defaults import REPORTING_YEAR
from wardbook.jobs import get_all_jobs, get_sql_statement
from wardbook.plans.bundle import BundledReport, report_bundle
from wardbook.plans.catalog import EXAMPLE_CATALOG, Catalog, ReportRequest, read_catalog
from wardbook.plans.catalog_run import catalog_report_run
from wardbook.plans.options import CatalogError, CatalogContext
from wardbook.plans.report_queue import StatusLog, report_queue_run, process_requests
from wardbook.plans.report_types import build_plan, list_report_types
from wardbook.plans.sql_file import EXAMPLE_FILE, bind_period, run_sql
from wardbook.reports.programs.enrollments import program_gender_crosstab

PATIENT_COLUMNS_CONFIG = {
    "patientAttributes": ["caste", "class"],
    "patientAddresses": ["address3", "cityVillage"],
}
CONTEXT_COLUMNS_CONFIG = PATIENT_COLUMNS_CONFIG | {
    "visitAttributes": ["Visit Status"],
    "showVisitInfo": "true",
    "showProvider": True,
}
PROGRAM_CROSSTAB = {
    "report": {
        "type": "programs",
        "config": {"programNamesToFilter": ["TB Program", "HIV Program"]},
    },
    "rowGroups": ["Gender"],
    "columnGroups": ["Program name"],
    "distinctGroups": ["Patient Identifier"],
    "showTotalRow": True,
    "showTotalColumn": "true",
}

# Options each report type needs to return rows from the sample tables. Unlisted types need no options.
CONFIGS = {
    "visits": CONTEXT_COLUMNS_CONFIG
    | {"applyDateRangeFor": "visitStopDate", "visitTypesToFilter": []},
    "observations": CONTEXT_COLUMNS_CONFIG
    | {"conceptValuesToFilter": ["0..20", "True"], "encounterPerRow": True},
    "forms": CONTEXT_COLUMNS_CONFIG
    | {
        "formNamesToFilter": ["Vitals"],
        "maxConceptSetLevels": "2",
        "programsToFilter": ["Diabetes"],
    },
    "formBuilder": CONTEXT_COLUMNS_CONFIG
    | {
        "formNamesToFilter": ["Child Welfare"],
        "conceptNameDisplayFormat": "fullySpecifiedName",
    },
    "obsTemplate": PATIENT_COLUMNS_CONFIG
    | {"templateName": "Vitals", "applyDateRangeFor": "encounterCreateDate"},
    "DateConceptValuesPatientsList": {
        "templateName": "Vaccination",
        "conceptNames": ["Vaccination Date"],
    },
    "obsCount": {
        "conceptNames": ["Posture"],
        "ageGroupName": [{"label": "young", "low": "0", "high": 30}],
    },
    "NumericConceptValuesCount": {
        "conceptNames": ["Haemoglobin"],
        "ageGroupName": "Haemoglobin",
    },
    "ObsCountByConceptClass": {"conceptClassNames": ["Question"]},
    "ObsValueCount": {"conceptNames": ["Pulse"]},
    "ipdPatients": PATIENT_COLUMNS_CONFIG
    | {"conceptNames": ["Weight", "Posture"], "filterBy": "Date of Discharge"},
    "labOrders": CONTEXT_COLUMNS_CONFIG
    | {"excludeColumns": ["address3"], "showOrderDateTime": False},
    "PatientsWithLabtestResults": {"conceptNames": ["MCH"], "testOutcome": ["normal"]},
    "OrderFulfillmentReport": {
        "type": "OrderFulfillmentReport",
        "orderTypes": ["Radiology Order"],
    },
    "programs": PATIENT_COLUMNS_CONFIG
    | {"showAllStates": True, "programAttributes": ["Stage"]},
    "obsCannedReport": {
        "enrolledProgram": "Diabetes",
        "conceptNames": ["WEIGHT"],
        "visitIndependentConcept": ["Weight"],
    },
    "programStateCount": {"programName": "TB Program"},
    "PatientProgramReport": {"programName": "TB Program"},
    "programStateTransitionReport": {"programName": "TB Program"},
    "aggregation": PROGRAM_CROSSTAB,
    "concatenated": {
        "reports": [
            {"name": "Visits", "type": "visits"},
            {"name": "Tests", "type": "TestCount"},
        ]
    },
    "sql": {"sqlPath": EXAMPLE_FILE},
}

REQUESTED_ROWS_SQL = """
    SELECT report, date_trunc('month', dated)::DATE, id FROM (
        SELECT 'opd_visits' AS report, date_stopped AS dated, visit_id AS id FROM visit
        WHERE NOT voided AND visit_type IN ('OPD', 'PHARMACY VISIT')
        UNION ALL SELECT 'blood_pressure', obs_datetime, obs_id FROM obs JOIN concept USING (concept_id)
        WHERE NOT voided AND lower(full_name) IN ('systolic', 'diastolic')
        UNION ALL SELECT 'hiv_program', date_enrolled, patient_program_id FROM patient_program
        WHERE NOT voided AND program = 'HIV Program')
    WHERE year(dated) = 2019"""


def test_date_placeholders_are_bound_in_any_position(hospital):
    sql = """-- it's #startDate#
        SELECT '#startDate#' AS text, #endDate# AS day, DATE '#startDate#' AS literal,
               '#endDate# 23:59' AS longer, '-- #other#' AS kept /* isn't */;  -- the end"""
    assert get_single_row(run_sql(hospital.records(), JANUARY, sql=sql)) == {
        "text": "2019-01-01",
        "day": date(2019, 1, 31),
        "literal": date(2019, 1, 1),
        "longer": "2019-01-31 23:59",
        "kept": "-- #other#",
    }


def test_sql_report_rejects_invalid_dates_and_non_query_statements(hospital):
    with pytest.raises(ValueError):
        bind_period("SELECT '#startDate#'", ("2019-01-01' OR '1", "2019-01-31"))
    with pytest.raises(ParseException):
        run_sql(hospital.records(), JANUARY, sql="DROP VIEW visit")


@pytest.mark.parametrize("report_type", list_report_types())
def test_every_report_type_returns_rows(spark, sample_dir, report_type):
    plan = build_plan({"type": report_type, "config": CONFIGS.get(report_type, {})})
    report_df = plan.report(Records(spark, sample_dir), REPORTING_YEAR)
    assert len({column.lower() for column in report_df.columns}) == len(
        report_df.columns
    )
    assert {plan.dated_by, *plan.order_by} <= {None, *report_df.columns}
    assert report_df.collect()


def test_catalog_crosstab_matches_job_output(spark, sample_dir):
    crosstab_df = build_plan(
        {"type": "aggregation", "config": PROGRAM_CROSSTAB}
    ).report(Records(spark, sample_dir), REPORTING_YEAR)
    actual = rows(
        crosstab_df.fillna(0),
        "is_total",
        "gender",
        "TB Program",
        "HIV Program",
        "(total)",
    )
    assert actual == rows(program_gender_crosstab(spark, sample_dir))


@pytest.mark.parametrize(
    ("entry", "complaint"),
    [
        ("visits", "expected an object"),
        ({"config": {}}, "type is required"),
        ({"type": "ledger"}, "unknown report type"),
        (
            {"type": "visits", "config": {"visitTypeToFilter": ["OPD"]}},
            "unknown options",
        ),
        ({"type": "visits", "config": {"visitTypesToFilter": "OPD"}}, "list of names"),
        ({"type": "visits", "config": {"forDataAnalysis": "perhaps"}}, "true or false"),
        (
            {"type": "visits", "config": {"applyDateRangeFor": "payday"}},
            "must be one of",
        ),
        (
            {"type": "visits", "config": {"patientAddresses": ["planet"]}},
            "address fields",
        ),
        ({"type": "forms", "config": {"formNamesToFilter": []}}, "at least one"),
        (
            {
                "type": "forms",
                "config": {"formNamesToFilter": ["A"], "maxConceptSetLevels": "deep"},
            },
            "whole number",
        ),
        (
            {"type": "labOrders", "config": {"conceptValuesToFilter": ["9..1"]}},
            "reversed",
        ),
        (
            {
                "type": "obsCount",
                "config": {"conceptNames": ["A"], "ageGroupName": [{"label": "x"}]},
            },
            "each band",
        ),
        (
            {
                "type": "concatenated",
                "config": {"reports": [{"name": "A", "type": "ledger"}]},
            },
            "unknown report type",
        ),
    ],
)
def test_invalid_entries_raise_descriptive_errors(entry, complaint):
    with pytest.raises(CatalogError, match=complaint):
        build_plan(entry)


def test_run_date_propagates_to_nested_reports(hospital):
    hospital.contact(bed_stays=[{"bed_id": 1, "date_started": "2019-01-10"}])
    entry = {
        "type": "concatenated",
        "config": {"reports": [{"name": "Stays", "type": "lengthOfStay"}]},
    }
    report_df = build_plan(entry, CatalogContext(today=date(2019, 1, 14))).report(
        hospital.records(), JANUARY
    )
    assert rows(report_df, "stay_days") == [(4,)]


def test_every_report_type_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "catalog.md").read_text()
    assert [name for name in list_report_types() if f"`{name}`" not in guide] == []


def test_invalid_entry_does_not_prevent_loading_catalog(spark, tmp_path):
    catalog = read_catalog(spark, EXAMPLE_CATALOG)
    assert (list(catalog.plans), list(catalog.faults)) == (
        ["opd_visits", "blood_pressure", "hiv_program"],
        ["legacy"],
    )
    (tmp_path / "cut.json").write_text('{"a": ')
    with pytest.raises(CatalogError, match="not JSON"):
        read_catalog(spark, tmp_path / "cut.json")


def test_queue_resumes_after_crash_and_writes_requested_rows_exactly_once(
    spark, scrambled_dir, tmp_path
):
    with fail_before_commit(after=2), pytest.raises(Interrupted):
        report_queue_run(spark, scrambled_dir, tmp_path)
    committed_paths = set(
        rows(StatusLog(spark, tmp_path).read().where("status = 'done'"), "output_path")
    )
    statuses = report_queue_run(spark, scrambled_dir, tmp_path).collect()

    done = [status for status in statuses if status.status == "done"]
    assert (len(committed_paths), len(done), len(statuses)) == (12, 36, 48)
    assert committed_paths < {(status.output_path,) for status in done}
    assert {status[:1] + status[2:] for status in statuses if status not in done} == {
        ("legacy", "rejected", None, None)
    }
    actual = []
    for status in done:
        written_rows = spark.read.parquet(status.output_path).collect()
        assert len(written_rows) == status.row_count
        actual += [(status.report, status.month, row[0]) for row in written_rows]
    assert_same_rows(actual, run_duckdb(scrambled_dir, REQUESTED_ROWS_SQL)[1])
    assert sum(
        spark.read.parquet(str(path)).count() for path in tmp_path.glob("reports/*")
    ) == len(actual)


def get_catalog_entry_sql(name):
    """Return the reference SQL for a standard catalog entry. All but three match the job of the same name."""
    job_aliases = {"lab_sql": "lab_test_counts", "started_visits": "visit_listing"}
    sql = get_sql_statement(get_all_jobs()[job_aliases.get(name, name)])
    if name == "started_visits":
        return f"{sql.rpartition('WHERE')[0]} WHERE year(date_started) = 2019)"
    if name == "obs_count_report":
        return f"{sql} WHERE question IN ('Chief Complaint', 'Systolic', 'Diastolic')"
    return sql


def test_standard_catalog_output_and_column_stats_match_reference_sql(
    spark, scrambled_dir, tmp_path
):
    stats_df = catalog_report_run(spark, scrambled_dir, output=tmp_path)
    expected_stats = []
    report_dirs = list(tmp_path.glob("*/"))
    for report_dir in report_dirs:
        columns, expected_rows = run_duckdb(
            scrambled_dir, get_catalog_entry_sql(report_dir.name)
        )
        output_table = pq.read_table(report_dir)
        assert output_table.column_names == columns, report_dir.name
        assert_same_rows(output_table.to_pylist(), expected_rows)
        for column, values in zip(columns, zip(*map(comparable, expected_rows))):
            expected_stats.append(
                (
                    report_dir.name,
                    column,
                    len(values),
                    values.count(None),
                    len(set(values) - {None}),
                )
            )
    assert len(report_dirs) == 29
    assert_same_rows(stats_df.collect(), expected_stats)


def test_catalog_run_returns_stats_for_empty_report_and_rejects_invalid_entry(
    hospital, tmp_path
):
    path = tmp_path / "catalog.json"
    entry = {"type": "frequencies", "config": {"conceptNames": ["Pulse"]}}
    path.write_text(
        json.dumps({"$typeAliases": {"frequencies": "ObsValueCount"}, "Pulses": entry})
    )
    columns = ("observations", "question", "value")
    assert rows(hospital.run("catalog_report_run", catalog=path)) == [
        ("Pulses", name, 0, 0, 0) for name in columns
    ]
    with pytest.raises(CatalogError, match="paperLedger"):
        hospital.run("catalog_report_run", catalog=EXAMPLE_CATALOG)


def test_queue_command_continues_after_failure_and_retries_on_rerun(hospital, tmp_path):
    hospital.visit(1)
    sql_path = tmp_path / "mine.sql"
    catalog = {
        "mine": {"type": "sql", "config": {"sqlPath": str(sql_path)}},
        "a/b": {"type": "visits"},
    }
    request_specs = [
        ("mine", "2019-01-31"),
        ("a/b", "2019-01-31"),
        ("a/b", "2019-01-10"),
        ("a/b", "2019-01-09"),
        ("x", "2019-01-31"),
    ]
    (tmp_path / "catalog.json").write_text(json.dumps(catalog))
    requests = [
        {"report": report, "start": "2019-01-01", "end": end}
        for report, end in request_specs
    ]
    (tmp_path / "requests.json").write_text(json.dumps(requests))
    command = [
        "queue",
        "--data",
        hospital.data_dir(),
        "--output",
        f"{tmp_path}/out",
        "--format",
        "csv",
    ]
    command += [
        "--catalog",
        f"{tmp_path}/catalog.json",
        "--requests",
        f"{tmp_path}/requests.json",
    ]

    def read_outcomes():
        return [
            row[2:]
            for row in rows(
                StatusLog(hospital.spark, tmp_path / "out").read(),
                "report",
                "end",
                "status",
                "row_count",
            )
        ]

    sql_path.write_text("SELECT no_such_column FROM visit")
    assert main(command) == 1
    assert read_outcomes() == [
        ("done", 0),
        ("done", 1),
        ("done", 1),
        ("failed", None),
        ("rejected", None),
    ]
    sql_path.write_text("SELECT visit_id FROM visit")
    assert main(command) == 0
    assert read_outcomes()[3] == ("done", 1)
    assert [file.read_text() for file in tmp_path.glob("out/reports/mine/*/*.csv")] == [
        "visit_id\n1\n"
    ]


def test_queued_summaries_and_crosstabs_are_written_in_display_order(
    hospital, tmp_path
):
    for gender, visit_type in (("M", "IPD"), ("F", "Eye"), ("F", "OPD")):
        hospital.obs(
            hospital.contact(hospital.person(gender=gender), visit_type), "Pulse", 70
        )
    groups = {
        "rowGroups": ["Gender"],
        "columnGroups": ["value"],
        "distinctGroups": ["identifier"],
    }
    crosstab = {
        "type": "aggregation",
        "config": {"report": {"type": "observations"}, "showTotalRow": True} | groups,
    }
    catalog = Catalog(
        {"counts": build_plan({"type": "visitCounts"}), "pulses": build_plan(crosstab)}
    )
    process_requests(
        hospital.records(),
        catalog,
        [ReportRequest(name, JANUARY) for name in catalog.plans],
        tmp_path,
        "csv",
    )

    counts_csv, pulses_csv = (
        next(tmp_path.glob(f"reports/{name}/*/*.csv")).read_text()
        for name in catalog.plans
    )
    assert counts_csv.splitlines()[1:] == [
        "0,General OPD,1",
        "3,Eye,1",
        "8,Total OPD,2",
        "9,IPD,1",
    ]
    assert pulses_csv.splitlines() == [
        "is_total,gender,70.00",
        "false,F,2",
        "false,M,1",
        "true,,3",
    ]


def test_bundle_writes_each_section_with_its_own_schema(hospital, tmp_path):
    reports = [
        BundledReport(
            "Zebra",
            lambda records, period: records.spark.sql("SELECT 7L AS id, 1.5D AS value"),
            row_id="id",
        ),
        BundledReport(
            "Ant",
            lambda records, period: records.spark.sql(
                f"SELECT 'x' AS value, {period.days} AS days"
            ),
        ),
    ]
    bundle_df = report_bundle(
        hospital.spark, hospital.data_dir(), JANUARY, tmp_path, reports
    )
    assert rows(bundle_df) == [(1, "Zebra", 7, "1.5", None), (2, "Ant", None, "x", 31)]
    columns_by_section = {
        path.name: hospital.spark.read.parquet(str(path)).columns
        for path in tmp_path.glob("*/")
    }
    assert columns_by_section == {
        "01_zebra": ["id", "value"],
        "02_ant": ["value", "days"],
    }


def test_run_command_passes_period_options_and_output(hospital, tmp_path):
    hospital.obs(hospital.contact(at="2021-05-05"), "Note", "fever again")
    data_args = ["--data", hospital.data_dir()]
    assert (
        main(
            [
                "run",
                "ipd_opd_visit_count",
                *data_args,
                "--period",
                "2021-05-01",
                "2021-05-31",
                "--output",
                f"{tmp_path}/a",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "run",
                "note_mentions",
                *data_args,
                "--set",
                'phrases=["FEVER"]',
                "--output",
                f"{tmp_path}/b",
            ]
        )
        == 0
    )
    assert main(["load", *data_args, "--output", f"{tmp_path}/c"]) == 0

    assert rows(hospital.spark.read.parquet(f"{tmp_path}/a")) == [(0, 1)]
    assert rows(hospital.spark.read.parquet(f"{tmp_path}/b"), "phrase") == [("FEVER",)]
    assert Records(hospital.spark, f"{tmp_path}/c").obs.count() == 1
    for invalid_args in (
        ["--period", "2021-05-01", "2021-05-31"],
        ["--set", "frases=[]"],
    ):
        with pytest.raises(SystemExit, match="2"):
            main(["run", "note_mentions", *data_args, *invalid_args])


def test_list_command_and_option_parsing(capsys):
    assert main(["list"]) == 0
    assert "daily_census" in capsys.readouterr().out
    raw_options = [
        "today=2020-02-01",
        "corrected=true",
        "visits=3",
        "grain=week",
        "cutoff=12:30",
    ]
    assert [parse_option(text)[1] for text in raw_options] == [
        date(2020, 2, 1),
        True,
        3,
        "week",
        time(12, 30),
    ]
