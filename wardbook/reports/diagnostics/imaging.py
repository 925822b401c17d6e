"""X-ray and ultrasound workload reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    lower,
)

from wardbook.clinical.details import (
    NO_ENCOUNTER_FILTER,
    Details,
    with_encounter_details,
)
from wardbook.clinical.observations import observations
from wardbook.clinical.orders import (
    RADIOLOGY_ORDER,
    ULTRASOUND_ORDER,
    get_uncancelled_orders,
)
from wardbook.clinical.visits import EMERGENCY
from wardbook.defaults import REPORTING_YEAR
from wardbook.functions.dates import as_date
from wardbook.functions.labels import recode
from wardbook.jobs import job
from wardbook.operators.joins import union_by_name, fill_missing_counts
from wardbook.operators.reshape import pivot_by_day_of_month, with_total_row
from wardbook.period import Period
from wardbook.sources.records import Records
from wardbook.sources.sinks import publish

ALL_XRAYS_SET = "Radiology"
ULTRASOUND_SET = "USG"

# X-ray concept sets by body region, in display order. Spellings match the concept dictionary.
XRAY_REGIONS = (
    "Chest",
    "Upper Extremeties",
    "Lower Extremeties",
    "Abdomen",
    "Spine",
    "PNS",
    "Skull",
    "Pelvis",
    "KUB",
    "Neck",
    "Facial Bone",
    "Hip Joints",
)
REGION_LABELS = {"chest": "Chest/Lungs"}

# Film sizes and their row numbers, which continue after the region rows. Two apostrophes denote inches.
FILM_SIZES = {"14''X17''": 15, "12''X15''": 16, "10''X12''": 17}
FILM_TOTAL = {"ordering": 19, "film_size": "Total films exposed"}

_IS_NEW = "order_action = 'NEW'"


def count_patients_by_day(
    records: Records,
    period: Period,
    *,
    order_types: Sequence[str] = (RADIOLOGY_ORDER, ULTRASOUND_ORDER),
) -> DataFrame:
    """Count distinct patients with a new, uncancelled order per date, pivoted by day of the month.

    Counts for the same day of the month are summed across months.
    """
    daily_counts = (
        get_uncancelled_orders(records, order_types, period)
        .where(_IS_NEW)
        .groupBy("order_type", as_date("date_created").alias("day"))
        .agg(count_distinct("patient_id").alias("patients"))
    )
    return pivot_by_day_of_month(daily_counts, ["order_type"], "day", "patients")


def count_ultrasound_cases(
    records: Records, period: Period, *, corrected: bool = False
) -> DataFrame:
    """Count uncancelled orders per body part in the ultrasound set. The grand total includes other studies.

    Body parts are identified by concept short name. By default, a cancellation row itself counts as a case,
    matching the legacy report; `corrected` excludes it.
    """
    orders = get_uncancelled_orders(
        records, [ULTRASOUND_ORDER], period, cancellations_too=not corrected
    )
    has_part = col("short_name").isNotNull()
    cases = records.dictionary.describe(
        orders, "concept_id", where=has_part, how="inner", part="short_name"
    )

    is_emergency = col("visit_type") == EMERGENCY
    counts_by_part = (
        with_encounter_details(
            cases,
            records,
            Details(visit=["visit_type"]),
            NO_ENCOUNTER_FILTER,
            "patient_id",
        )
        .groupBy("part")
        .agg(
            count_if(~is_emergency).alias("opd_ward"),
            count_if(is_emergency).alias("emergency"),
            count("*").alias("total"),
        )
    )
    body_parts = (
        records.concept.where(
            records.dictionary.is_member_of(ULTRASOUND_SET) & has_part
        )
        .selectExpr("short_name AS part")
        .distinct()
    )
    part_rows = fill_missing_counts(body_parts, counts_by_part, ["part"]).selectExpr(
        "1 AS ordering", "*"
    )
    total_row = cases.selectExpr(
        "2 AS ordering", "'Grand Total Patient Scanned' AS part", "count(*) AS total"
    )
    return union_by_name([part_rows, total_row])


def count_xrays_by_region(
    records: Records, period: Period, *, regions: Sequence[str] = XRAY_REGIONS
) -> DataFrame:
    """Count new, uncancelled X-ray orders by the concept set of their study.

    An order whose study belongs to two sets is counted twice, including in the total.
    """
    counts_by_study = (
        get_uncancelled_orders(records, [RADIOLOGY_ORDER], period)
        .where(_IS_NEW)
        .groupBy("concept_id")
        .count()
    )
    counts_with_sets = records.dictionary.describe(
        counts_by_study, "concept_id", how="inner", sets=array_distinct("member_of")
    )
    set_name = lower("stored_name")
    region_order = {
        region.lower(): position for position, region in enumerate(regions, start=1)
    }
    region_rows = (
        counts_with_sets.withColumn("stored_name", explode("sets"))
        .where(set_name != ALL_XRAYS_SET.lower())
        .select(
            recode(set_name, region_order, len(regions) + 1).alias("ordering"),
            recode(set_name, REGION_LABELS, col("stored_name")).alias("region"),
            col("count").alias("cases"),
        )
    )
    return with_total_row(
        region_rows, "cases", {"ordering": len(regions) + 2, "region": "Total cases"}
    )


def count_films(
    records: Records, period: Period, *, sizes: Mapping[str, int] = FILM_SIZES
) -> DataFrame:
    """Count films per size, with a total row. The period filters on the entry date (`date_created`)."""
    dictionary = records.dictionary
    films = observations(records).where(
        dictionary.answers(*sizes) & period.covers("date_created")
    )
    films_with_size = films.withColumn(
        "film_size", dictionary.spelled("value_coded", list(sizes))
    )
    film_rows = films_with_size.select(
        recode("film_size", sizes).alias("ordering"), "film_size", lit(1).alias("films")
    )
    return with_total_row(film_rows, "films", FILM_TOTAL)


@job
def imaging_patients_by_day(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Write the X-ray and ultrasound patient counts for a period by day of the month."""
    return publish(
        count_patients_by_day(Records(spark, data_dir), period, **options), output
    )


@job
def ultrasound_cases(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Write the ultrasound cases per body part, split by emergency and other visits, with a grand total."""
    cases = count_ultrasound_cases(Records(spark, data_dir), period, **options)
    return publish(cases, output, order_by=["ordering", "part"])


@job
def xray_orders_by_region(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Write the X-ray orders per body region in display order, with a total."""
    orders = count_xrays_by_region(Records(spark, data_dir), period, **options)
    return publish(orders, output, order_by=["ordering", "region"])


@job
def xray_film_usage(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Write the X-ray films exposed per size, with a total."""
    return publish(
        count_films(Records(spark, data_dir), period, **options),
        output,
        order_by=["ordering"],
    )
