"""The report types available in a catalog, and the builders that turn their options into report plans."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from wardbook.clinical.details import Details, EncounterFilter
from wardbook.clinical.observations import Field, ValueKind, make_fields
from wardbook.clinical.patients import ADDRESS_FIELDS, IDENTITY_FIELDS
from wardbook.functions.columns import snake_case
from wardbook.functions.labels import Band
from wardbook.functions.value_filter import ValueFilter
from wardbook.medication.listings import list_prescriptions
from wardbook.operators.crosstab import (
    crosstab_cells,
    pivot_dynamic_columns,
    pivot_fixed_columns,
)
from wardbook.operators.reshape import pivot_cells
from wardbook.period import Period
from wardbook.plans.bundle import BundledReport, bundle_reports
from wardbook.plans.options import CatalogError, CatalogContext, ReportOptions
from wardbook.plans.sql_file import run_sql_file
from wardbook.reports.clinics import child_welfare, chronic, eye
from wardbook.reports.diagnostics import imaging, laboratory
from wardbook.reports.diagnostics.orders import list_fulfillment
from wardbook.reports.forms import listings as forms
from wardbook.reports.inpatient import activity, census, occupancy, stays, worklist
from wardbook.reports.morbidity import diagnoses, sheets
from wardbook.reports.observations import counts as observation_counts
from wardbook.reports.observations.listings import (
    ObservationFilter,
    list_observations,
    list_observations_by_encounter,
)
from wardbook.reports.programs import enrollments, states
from wardbook.reports.visits import counts as visit_counts
from wardbook.reports.visits import listings as visits
from wardbook.reports.visits.registrations import list_registrations
from wardbook.sources.records import Records, Report
from wardbook.sources.scratch import materialize


@dataclass(frozen=True)
class ReportPlan:
    """A configured report, ready to run.

    `dated_by` is set if the period is only used to filter that output column, so one run can be reused
    for multiple periods. Other reports may specify a sort order with `order_by`.
    """

    report: Report
    dated_by: str | None = None
    order_by: Sequence[str] = ()


# Built-in band groups available to every catalog. A catalog may define more, or list bands inline.
AGE_GROUPS = {
    "All Ages": observation_counts.ALL_AGES,
    "Haemoglobin": observation_counts.HAEMOGLOBIN_AGE_BANDS,
}
RANGE_GROUPS = {"Haemoglobin": observation_counts.HAEMOGLOBIN_BANDS}

# Display headings whose column name is not simply the heading in snake case.
_HEADING_TO_COLUMN = {
    "patient_identifier": "identifier",
    "program_name": "program",
    "test_name": "test",
}

_VISIT_COLUMNS = ("visit_id", "visit_type", "date_started", "date_stopped")
_ID_COLUMNS = (
    "patient_id",
    "person_id",
    "visit_id",
    "encounter_id",
    "obs_id",
    "form_id",
    "order_id",
    "result_id",
    "patient_program_id",
    "entry_no",
)

# Output sort columns for the report types that have a fixed row order.
_SORT_COLUMNS = {
    "admissionWorklist": ["ward"],
    "eyeClinic": ["ordering", "label"],
    "inpatientActivity": ["line_no"],
    "lengthOfStay": ["admitted_at", "patient_id"],
    "morbiditySheet": ["month", "diagnosis"],
    "TestCount": ["department", "test"],
    "ultrasoundCases": ["ordering", "part"],
    "visitCounts": ["display_order", "label"],
    "xrayFilms": ["ordering"],
    "xrayOrders": ["ordering", "region"],
}

_PLAN_BUILDERS: dict[str, Callable[[ReportOptions], ReportPlan]] = {}


def build_plan(entry: object, context: CatalogContext = CatalogContext()) -> ReportPlan:
    """Build a plan from a catalog entry's `type` and `config`. Raises `CatalogError` if either is invalid."""
    header = ReportOptions(entry)
    declared_type = header.text("type")
    options = ReportOptions(header.value("config", {}), context)
    report_type = str(context.type_aliases.get(declared_type, declared_type))
    if report_type not in _PLAN_BUILDERS:
        raise CatalogError(f"unknown report type {report_type!r}")
    if options.text("type", declared_type) != declared_type:
        raise CatalogError("the options name another type than the entry")
    plan = _PLAN_BUILDERS[report_type](options)
    options.refuse_others()
    return replace(plan, order_by=_SORT_COLUMNS.get(report_type, plan.order_by))


def list_report_types() -> list[str]:
    """Return the valid values for a catalog entry's `type`."""
    return sorted(_PLAN_BUILDERS, key=str.lower)


def _register_builder(*type_names: str) -> Callable:
    def register(
        builder: Callable[[ReportOptions], ReportPlan],
    ) -> Callable[[ReportOptions], ReportPlan]:
        _PLAN_BUILDERS.update(dict.fromkeys(type_names, builder))
        return builder

    return register


def _columns(headings: Sequence[str]) -> list[str]:
    return [
        _HEADING_TO_COLUMN.get(column, column) for column in map(snake_case, headings)
    ]


def _parse_details(options: ReportOptions, *, of_visit: bool = False) -> Details:
    """Parse the optional output columns. Internal IDs are included only if `forDataAnalysis` is set."""
    address_fields = _columns(
        options.names("patientAddresses") + options.names("addressAttributes")
    )
    if unknown := set(address_fields).difference(ADDRESS_FIELDS):
        raise CatalogError(f"unknown address fields {sorted(unknown)}")
    return Details(
        patient=(
            *(IDENTITY_FIELDS if options.flag("showPatientInfo", True) else ()),
            *address_fields,
        ),
        patient_attributes=options.labels("patientAttributes")
        | options.labels("personAttributes"),
        visit=_VISIT_COLUMNS if of_visit and options.flag("showVisitInfo") else (),
        visit_attributes=options.labels("visitAttributes") if of_visit else (),
        providers=of_visit and options.flag("showProvider"),
        exclude=(
            *(() if options.flag("forDataAnalysis") else _ID_COLUMNS),
            *_columns(options.names("excludeColumns")),
        ),
    )


def _parse_encounter_options(options: ReportOptions) -> dict:
    """Parse the options shared by all encounter-based listings."""
    filters = (
        options.names(name)
        for name in ("visitTypesToFilter", "locationTagsToFilter", "programsToFilter")
    )
    return {
        "setting": EncounterFilter(*filters),
        "details": _parse_details(options, of_visit=True),
    }


def _parse_observation_options(options: ReportOptions) -> dict:
    short_names = options.choice(
        "conceptNameDisplayFormat",
        {"shortNamePreferred": True, "fullySpecifiedName": False},
    )
    return _parse_encounter_options(options) | {"short_names": short_names}


def _parse_form_options(options: ReportOptions) -> dict:
    return _parse_observation_options(options) | {
        "questions": options.labels("conceptNames")
    }


def _parse_values(options: ReportOptions) -> tuple[str, ...]:
    values = options.names("conceptValuesToFilter")
    try:
        ValueFilter.parse(values)
    except ValueError as error:
        raise CatalogError(str(error)) from error
    return values


def _parse_age_bands(options: ReportOptions) -> Sequence[Band]:
    return _parse_bands(options, "ageGroupName", options.context.age_groups, AGE_GROUPS)


def _parse_bands(
    options: ReportOptions,
    name: str,
    custom: Mapping[str, object],
    builtin: Mapping[str, Sequence[Band]],
) -> Sequence[Band]:
    band_spec = options.value(name, "")
    if isinstance(band_spec, str):
        band_spec = custom.get(band_spec, band_spec)
    if not (isinstance(band_spec, list) and band_spec):
        return options.choice(name, builtin)
    try:
        return [
            Band(band["label"], float(band["low"]), float(band.get("high", Band.high)))
            for band in band_spec
        ]
    except (KeyError, TypeError, ValueError) as error:
        raise CatalogError(
            f"each band of {name} needs a label and a numeric low, and may have a high"
        ) from error


def _build_listing_plan(
    report: Callable[..., DataFrame], date_column: str | None, **options
) -> ReportPlan:
    return ReportPlan(
        partial(report, **options),
        None if date_column in options["details"].exclude else date_column,
    )


def _fields(options: ReportOptions, questions: Mapping[str, str]) -> dict[str, Field]:
    return make_fields(
        questions,
        options.choice(
            "conceptValueType", {"shown": ValueKind.SHOWN, "number": ValueKind.NUMBER}
        ),
    )


def _build_pivot_plan(report: Callable[..., DataFrame], **options) -> ReportPlan:
    """Build a plan with one column per question, taken from `questions` or else inferred from the data."""
    if options.get("questions"):
        return ReportPlan(partial(report, **options))
    return ReportPlan(
        lambda records, period: pivot_cells(
            materialize(report(records, period, **options))
        )
    )


@_register_builder("visits", "visitReport")
def _plan_visits(options: ReportOptions) -> ReportPlan:
    dated_by = options.choice(
        "applyDateRangeFor", {"visitStartDate": "start", "visitStopDate": "stop"}
    )
    kwargs = {
        "visit_types": options.names("visitTypesToFilter"),
        "details": _parse_details(options, of_visit=True),
    }
    return _build_listing_plan(
        visits.list_visits,
        visits.VISIT_DATE_COLUMNS[dated_by],
        dated_by=dated_by,
        **kwargs,
    )


@_register_builder("observations")
def _plan_observations(options: ReportOptions) -> ReportPlan:
    options.choice("applyDateRangeFor", {"obsDate": None})
    obs_filter = ObservationFilter(
        options.names("conceptNamesToFilter"),
        options.names("conceptClassesToFilter"),
        _parse_values(options),
    )
    if options.flag("encounterPerRow"):
        return _build_pivot_plan(
            list_observations_by_encounter,
            selection=obs_filter,
            **_parse_observation_options(options),
        )
    return _build_listing_plan(
        list_observations,
        "obs_datetime",
        selection=obs_filter,
        **_parse_observation_options(options),
    )


@_register_builder("forms")
def _plan_forms(options: ReportOptions) -> ReportPlan:
    options.choice("applyDateRangeFor", {"obsDate": None})
    form_names = options.names("formNamesToFilter", required=True)
    levels = options.count("maxConceptSetLevels")
    return _build_pivot_plan(
        forms.list_forms,
        forms=form_names,
        levels=levels,
        **_parse_form_options(options),
    )


@_register_builder("formBuilder")
def _plan_named_forms(options: ReportOptions) -> ReportPlan:
    options.choice("applyDateRangeFor", {"obsDate": None})
    return _build_pivot_plan(
        forms.list_named_forms,
        form_names=options.names("formNamesToFilter"),
        **_parse_form_options(options),
    )


@_register_builder("obsTemplate")
def _plan_template_encounters(options: ReportOptions) -> ReportPlan:
    return _build_pivot_plan(
        forms.list_template_encounters,
        template=options.text("templateName"),
        dated_by=options.choice(
            "applyDateRangeFor",
            {"encounterDate": "encounter", "encounterCreateDate": "entry"},
        ),
        levels=options.count("maxConceptSetLevels"),
        **_parse_form_options(options),
    )


@_register_builder("DateConceptValuesPatientsList")
def _plan_patients_by_date(options: ReportOptions) -> ReportPlan:
    template = options.text("templateName")
    questions = options.names("conceptNames", required=True)
    return _build_listing_plan(
        forms.list_patients_by_date,
        "completion_date",
        template=template,
        questions=questions,
        levels=options.count("maxConceptSetLevels"),
        details=_parse_details(options),
    )


@_register_builder("obsCount")
def _plan_answer_count(options: ReportOptions) -> ReportPlan:
    spec = observation_counts.AnswerCountSpec(
        options.names("conceptNames", required=True),
        options.names("visitTypes"),
        closed_visits_only=options.flag("countOnlyClosedVisits"),
        once_per_patient=options.flag("countOncePerPatient"),
    )
    return ReportPlan(
        partial(
            observation_counts.count_answers,
            counts=[spec],
            ages=_parse_age_bands(options),
        )
    )


@_register_builder("NumericConceptValuesCount")
def _plan_range_count(options: ReportOptions) -> ReportPlan:
    kwargs = {
        "questions": options.names("conceptNames", required=True),
        "values": _parse_bands(
            options, "rangeGroupName", options.context.range_groups, RANGE_GROUPS
        ),
        "ages": _parse_age_bands(options),
        "once_per_patient": options.flag("countOncePerPatient"),
    }
    return ReportPlan(partial(observation_counts.count_by_range, **kwargs))


@_register_builder("ObsCountByConceptClass")
def _plan_class_count(options: ReportOptions) -> ReportPlan:
    return ReportPlan(
        partial(
            observation_counts.count_by_class,
            classes=options.names("conceptClassNames", required=True),
        )
    )


@_register_builder("ObsValueCount")
def _plan_value_count(options: ReportOptions) -> ReportPlan:
    return ReportPlan(
        partial(
            observation_counts.count_values,
            questions=options.names("conceptNames", required=True),
        )
    )


@_register_builder("diagnosisCount")
def _plan_diagnosis_count(options: ReportOptions) -> ReportPlan:
    return ReportPlan(
        partial(
            diagnoses.count_patients_by_sex, visit_types=options.names("visitTypes")
        )
    )


@_register_builder("ipdPatients")
def _plan_inpatients(options: ReportOptions) -> ReportPlan:
    dated_by = options.choice(
        "filterBy", {"Date of Admission": "admission", "Date of Discharge": "discharge"}
    )
    kwargs = {
        "fields": _fields(options, options.labels("conceptNames")),
        "details": _parse_details(options),
    }
    return _build_listing_plan(
        stays.list_inpatients,
        stays.STAY_DATE_COLUMNS[dated_by],
        dated_by=dated_by,
        **kwargs,
    )


@_register_builder("labOrders")
def _plan_lab_orders(options: ReportOptions) -> ReportPlan:
    kwargs = {
        "tests": options.names("conceptNamesToFilter"),
        "values": _parse_values(options),
        "referred_out": options.flag("showReferredOutTests", True),
    }
    plan = _build_listing_plan(
        laboratory.list_lab_orders,
        "ordered_at",
        **kwargs,
        **_parse_encounter_options(options),
    )
    if options.flag("showOrderDateTime", True):
        return plan
    return ReportPlan(
        lambda records, period: plan.report(records, period).drop("ordered_at")
    )


@_register_builder("PatientsWithLabtestResults")
def _plan_patients_with_results(options: ReportOptions) -> ReportPlan:
    kwargs = {
        "tests": options.names("conceptNames", required=True),
        "outcomes": options.names("testOutcome"),
    }
    return _build_listing_plan(
        laboratory.list_patients_with_results,
        "accession_time",
        **kwargs,
        details=_parse_details(options),
    )


@_register_builder("OrderFulfillmentReport")
def _plan_fulfillment(options: ReportOptions) -> ReportPlan:
    return _build_listing_plan(
        list_fulfillment,
        "date_created",
        order_types=options.names("orderTypes"),
        details=_parse_details(options),
    )


@_register_builder("DrugOrder")
def _plan_prescriptions(options: ReportOptions) -> ReportPlan:
    return ReportPlan(partial(list_prescriptions, details=_parse_details(options)))


@_register_builder("PatientReport")
def _plan_registrations(options: ReportOptions) -> ReportPlan:
    return ReportPlan(list_registrations, "registered_on")


@_register_builder("programs")
def _plan_enrollments(options: ReportOptions) -> ReportPlan:
    new_only = options.choice(
        "applyDateRangeFor", {"enrollmentPeriod": False, "enrollmentDate": True}
    )
    return _build_listing_plan(
        enrollments.list_enrollments,
        "date_enrolled" if new_only else None,
        programs=options.names("programNamesToFilter"),
        new_only=new_only,
        all_states=options.flag("showAllStates"),
        attributes=options.names("programAttributes"),
        details=_parse_details(options),
    )


@_register_builder("obsCannedReport")
def _plan_patient_snapshot(options: ReportOptions) -> ReportPlan:
    options.choice("applyDateRangeFor", {"ObsRecording": None})
    all_time_questions = options.labels("visitIndependentConcept")
    if isinstance(options.value("visitIndependentConcept", []), list):
        all_time_questions = {
            f"{column}_ever": name for column, name in all_time_questions.items()
        }
    kwargs = {
        "program": options.text("enrolledProgram"),
        "in_period": _fields(options, options.labels("conceptNames", required=True)),
        "ever": _fields(options, all_time_questions),
        "only_while_enrolled": options.flag("showObsOnlyForProgramDuration"),
    }
    return ReportPlan(
        partial(
            enrollments.snapshot_patients, **kwargs, details=_parse_details(options)
        )
    )


@_register_builder("aggregation")
def _plan_crosstab(options: ReportOptions) -> ReportPlan:
    source_report = build_plan(options.value("report"), options.context).report
    option_keys = ("rowGroups", "columnGroups", "distinctGroups")
    row_cols, pivot_cols, distinct_cols = (
        _columns(options.names(key, required=True)) for key in option_keys
    )
    totals = {
        "total_row": options.flag("showTotalRow"),
        "total_column": options.flag("showTotalColumn"),
    }
    pivot_values = options.labels("columnValues")
    if pivot_values and len(pivot_cols) > 1:
        raise CatalogError("columnValues needs a single column group")

    def build_crosstab(records: Records, period: Period) -> DataFrame:
        cells = crosstab_cells(
            source_report(records, period),
            row_cols,
            pivot_cols,
            distinct_cols,
            **totals,
        )
        if pivot_values:
            return pivot_fixed_columns(
                cells, row_cols, pivot_cols[0], pivot_values, **totals
            )
        return pivot_dynamic_columns(
            materialize(cells), row_cols, pivot_cols, total_row=totals["total_row"]
        )

    return ReportPlan(build_crosstab, order_by=["is_total", *row_cols])


@_register_builder("concatenated")
def _plan_bundle(options: ReportOptions) -> ReportPlan:
    entries = options.value("reports")
    if not (isinstance(entries, list) and entries):
        raise CatalogError("reports must list at least one report")
    reports = [
        BundledReport(
            header.text("name"),
            build_plan(entry, options.context).report,
            header.text("rowId", ""),
        )
        for entry, header in zip(entries, map(ReportOptions, entries))
    ]
    return ReportPlan(partial(bundle_reports, reports=reports))


@_register_builder("morbiditySheet")
def _plan_morbidity_sheet(options: ReportOptions) -> ReportPlan:
    kwargs = {
        "diagnoses": options.names("conceptNames"),
        "corrected": options.flag("corrected"),
    }
    return ReportPlan(
        lambda records, period: sheets.build_morbidity_sheets(
            records, period.months(), **kwargs
        )
    )


@_register_builder("sql")
def _plan_sql_file(options: ReportOptions) -> ReportPlan:
    path = options.text("sqlPath")
    is_absolute = path.startswith("/") or ":/" in path
    return ReportPlan(
        partial(
            run_sql_file,
            path=path if is_absolute else f"{options.context.folder}/{path}",
        )
    )


@_register_builder("visitRegister")
def _plan_visit_register(options: ReportOptions) -> ReportPlan:
    return ReportPlan(lambda records, period: visits.build_visit_register(records))


@_register_builder("childWelfareRegister")
def _plan_child_welfare_register(options: ReportOptions) -> ReportPlan:
    return ReportPlan(
        lambda records, period: child_welfare.build_register(
            records, today=options.context.today
        )
    )


@_register_builder("bedOccupancySeries")
def _plan_occupancy_series(options: ReportOptions) -> ReportPlan:
    kwargs = {
        "grain": options.choice(
            "grain", {grain: grain for grain in ("month", *occupancy.GRAINS)}
        ),
        "corrected": options.flag("corrected"),
        "today": options.context.today,
    }
    return ReportPlan(
        lambda records, period: occupancy.occupancy_over_time(records, **kwargs),
        order_by=[kwargs["grain"]],
    )


def _plan_fixed_report(
    report: Callable[..., DataFrame], options: ReportOptions
) -> ReportPlan:
    """Build a plan that passes `today` and the `corrected` option only if the report accepts them."""
    parameters = inspect.signature(report).parameters
    kwargs = {"today": options.context.today} if "today" in parameters else {}
    if "corrected" in parameters:
        kwargs["corrected"] = options.flag("corrected")
    return ReportPlan(partial(report, **kwargs))


def _plan_program_report(
    report: Callable[..., DataFrame], options: ReportOptions
) -> ReportPlan:
    return ReportPlan(partial(report, program=options.text("programName")))


# Report types grouped by the plan builder they share.
_SIMPLE_TYPES = {
    _plan_program_report: {
        "programStateCount": states.count_patients_per_state,
        "PatientProgramReport": states.list_patient_states,
        "programStateTransitionReport": states.count_transitions,
    },
    _plan_fixed_report: {
        "IpdOpdVisitCount": visit_counts.count_inpatient_and_outpatient_visits,
        "visitCounts": visit_counts.count_visits_by_type,
        "visitsByNationality": visit_counts.count_by_category,
        "admissionsByNationality": partial(
            visit_counts.count_by_category, admitted_patients=True
        ),
        "indicatorTally": child_welfare.tally_indicators,
        "census": census.take_census,
        "lengthOfStay": occupancy.list_spells,
        "deliveries": activity.count_deliveries,
        "morbidityDeaths": diagnoses.count_deaths,
        "morbidityReferrals": diagnoses.count_referrals,
        "imagingPatients": imaging.count_patients_by_day,
        "xrayOrders": imaging.count_xrays_by_region,
        "xrayFilms": imaging.count_films,
        "TestCount": laboratory.count_results_per_test,
        "admissionWorklist": worklist.reconcile_admissions,
        "bedOccupancy": occupancy.occupancy_of_period,
        "chronicCare": chronic.summarize_chronic_care,
        "dischargeTiming": census.count_discharges_by_time,
        "eyeClinic": eye.summarize_eye_clinic,
        "inpatientActivity": activity.draw_up_return,
        "ultrasoundCases": imaging.count_ultrasound_cases,
    },
}
_PLAN_BUILDERS.update(
    (name, partial(builder, report))
    for builder, reports in _SIMPLE_TYPES.items()
    for name, report in reports.items()
)
