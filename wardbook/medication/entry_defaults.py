"""Fill missing drug order fields with the prescribing screen's defaults."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from wardbook.clinical.orders import DRUG_ORDER
from wardbook.functions.labels import recode
from wardbook.jobs import job
from wardbook.operators.filters import filter_by_labels, exclude_voided
from wardbook.sources.records import Records


@dataclass(frozen=True)
class MedicationDefaults:
    """Default (dose unit, route) per drug form, and the maximum doses per day for each longer duration unit."""

    forms: Mapping[str, tuple[str | None, str | None]]
    duration_units: Mapping[str, float]
    usual_duration_unit: str
    instructions: str


# Defaults used by the prescribing screen. Forms that are spread on the skin have no dose unit.
STANDARD_DEFAULTS = MedicationDefaults(
    forms={
        "Ayurvedic": ("Teaspoon", "Oral"),
        "Capsule": ("Capsule(s)", "Oral"),
        "Cream": (None, "Topical"),
        "Drops": ("Drop", "Topical"),
        "Food Supplement": ("Unit(s)", "Oral"),
        "Gel": (None, "Topical"),
        "Granule": ("Unit(s)", "Oral"),
        "Inhaler": ("Puff(s)", "Inhalation"),
        "Injection": ("mg", "Intravenous"),
        "Jelly": (None, "Topical"),
        "Liquid": ("ml", "Oral"),
        "Lotion": (None, "Topical"),
        "Ointment": (None, "Topical"),
        "Pessary": ("Unit(s)", "Per Vaginal"),
        "Powder": ("mg", "Topical"),
        "Solution": ("ml", "Topical"),
        "Spray": ("Puff(s)", "Nasal"),
        "Syrup": ("ml", "Oral"),
        "Tablet": ("Tablet(s)", "Oral"),
    },
    duration_units={"Month(s)": 1 / 30, "Week(s)": 1 / 7},
    usual_duration_unit="Day(s)",
    instructions="As directed",
)


def fill_defaults(
    drugs: DataFrame, defaults: MedicationDefaults = STANDARD_DEFAULTS
) -> DataFrame:
    """Fill null `dose_units`, `route`, `duration_unit` and `instructions` in flat drug rows, keeping empty strings."""
    sorted_thresholds = sorted(
        defaults.duration_units.items(), key=lambda item: item[1]
    )
    duration_cases = [
        when(col("doses_per_day") <= max_doses, unit)
        for unit, max_doses in sorted_thresholds
    ]
    fill_values = {
        "dose_units": recode(
            "form", {form: unit for form, (unit, _) in defaults.forms.items()}
        ),
        "route": recode(
            "form", {form: route for form, (_, route) in defaults.forms.items()}
        ),
        "duration_unit": coalesce(*duration_cases, lit(defaults.usual_duration_unit)),
        "instructions": lit(defaults.instructions),
    }
    return drugs.withColumns(
        {column: coalesce(column, value) for column, value in fill_values.items()}
    )


@job
def medication_defaults(
    spark: SparkSession, data_dir: str, defaults: MedicationDefaults = STANDARD_DEFAULTS
) -> DataFrame:
    """Fill missing dose units, routes, duration units and instructions for all non-voided drug orders."""
    orders = filter_by_labels(
        exclude_voided(Records(spark, data_dir).clinical_orders),
        "order_type",
        [DRUG_ORDER],
    )
    filled = fill_defaults(orders.select("order_id", "drug.*"), defaults)
    return filled.select(
        "order_id", "dose_units", "route", "duration_unit", "instructions"
    )
