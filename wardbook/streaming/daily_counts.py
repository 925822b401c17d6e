"""Daily counts of ward movements and reportable diagnoses, in which a late entry counts on its own date."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct

from wardbook.clinical.admissions import (
    ADMISSION,
    TRANSFER,
    is_counted_discharge,
    is_live,
    is_undone_discharge,
)
from wardbook.clinical.diagnoses import REPORTABLE_SET
from wardbook.clinical.visits import get_live_visits
from wardbook.functions.columns import any_of, explode_matching_cases
from wardbook.functions.dates import as_date
from wardbook.jobs import job
from wardbook.operators.filters import exclude_voided
from wardbook.sources.filed_table import (
    MergeSpec,
    FiledTable,
    partition_by_id_range,
    partition_by_month,
    partition_by_year,
)
from wardbook.sources.records import Records
from wardbook.sources.scratch import resolve_output_dir
from wardbook.streaming.arrivals import MicroBatch, read_table_stream, run_stream


def keep_ward_movements(
    encounters: DataFrame, records: Records, output_dir: str, every: str | None = None
) -> DataFrame:
    """Consume a stream of encounters and return movement counts for live visits by date and location."""
    movement_types = {
        "admissions": (is_live(ADMISSION), "encounter_datetime"),
        "transfers": (is_live(TRANSFER), "encounter_datetime"),
        "discharges": (is_counted_discharge(), "encounter_datetime"),
        "undone_discharges": (
            is_undone_discharge() & col("date_voided").isNotNull(),
            "date_voided",
        ),
    }
    movement_col = explode_matching_cases(
        (
            condition,
            struct(
                lit(kind).alias("kind"), as_date(timestamp_col).alias("movement_date")
            ),
        )
        for kind, (condition, timestamp_col) in movement_types.items()
    )
    indicator_exprs = [
        f"bigint(move.kind = '{kind}') AS {kind}" for kind in movement_types
    ]
    updates = encounters.withColumn("move", movement_col).selectExpr(
        "visit_id", "move.movement_date", "location_id", *indicator_exprs
    )
    merge_spec = _build_sum_merge_spec(["movement_date", "location_id"], movement_types)
    table = FiledTable(
        records.spark,
        output_dir,
        updates.drop("visit_id").schema,
        partition_by_year("movement_date"),
        merge_spec,
    )

    def filter_to_live_visits(batch_df: DataFrame) -> DataFrame:
        visits = get_live_visits(records).where(
            _build_id_range_filter(batch_df, "visit_id")
        )
        return batch_df.join(visits.select("visit_id"), "visit_id").drop("visit_id")

    run_stream(
        updates,
        lambda batch: batch.add_to(table, filter_to_live_visits),
        output_dir,
        every,
    )
    return table.read()


def _build_sum_merge_spec(keys: Sequence[str], measures: Iterable[str]) -> MergeSpec:
    return MergeSpec(keys, {measure: f"sum({measure})" for measure in measures})


def _build_id_range_filter(df: DataFrame, id_col: str) -> Column:
    """Build a range predicate covering every non-null ID in `df`, so scans can skip files outside those ranges."""
    id_ranges = (
        df.where(isnotnull(id_col))
        .groupBy(partition_by_id_range(id_col)[1])
        .agg(F.min(id_col), F.max(id_col))
    )
    return any_of(
        col(id_col).between(min_id, max_id) for _, min_id, max_id in id_ranges.collect()
    )


def stream_diagnosis_counts(
    obs: DataFrame,
    records: Records,
    output_dir: str,
    every: str | None = None,
    set_name: str = REPORTABLE_SET,
) -> DataFrame:
    """Consume a stream of observations and return daily observation and patient counts per diagnosis in a set.

    Distinct patient counts are not additive across micro-batches. The `patients` table therefore stores each
    (date, diagnosis, patient) key, and only new keys increment the patient count in the `counts` table.
    """
    dictionary = records.dictionary
    case_keys = ["obs_date", "diagnosis", "person_id"]
    matching_obs = dictionary.keep(
        exclude_voided(obs), "value_coded", dictionary.is_member_of(set_name)
    )
    enriched_obs = dictionary.describe(
        matching_obs, "value_coded", diagnosis="full_name"
    )
    cases = enriched_obs.withColumn("obs_date", as_date("obs_datetime")).select(
        *case_keys
    )
    partition_spec = partition_by_month("obs_date")
    patients_table = FiledTable(
        records.spark,
        f"{output_dir}/patients",
        cases.schema,
        partition_spec,
        MergeSpec(case_keys, {}),
    )
    schema = "obs_date date, diagnosis string, observations bigint, patients bigint"
    merge_spec = _build_sum_merge_spec(case_keys[:2], ["observations", "patients"])
    counts_table = FiledTable(
        records.spark, f"{output_dir}/counts", schema, partition_spec, merge_spec
    )

    def compute_increments(batch_df: DataFrame) -> DataFrame:
        date_to_partition = dict(
            batch_df.select(
                col("obs_date").cast("string"), partition_spec[1].cast("string")
            )
            .distinct()
            .collect()
        )
        date_filter = col("obs_date").isin(
            [as_date(lit(day)) for day in date_to_partition]
        )
        existing_cases = patients_table.read(set(date_to_partition.values())).where(
            date_filter
        )
        per_patient = (
            batch_df.groupBy(*case_keys)
            .count()
            .join(existing_cases.withColumn("is_known", lit(True)), case_keys, "left")
        )
        return per_patient.selectExpr(
            *case_keys[:2],
            "count AS observations",
            "bigint(is_known IS NULL) AS patients",
        )

    def upsert_batch(batch: MicroBatch) -> None:
        # Write the counts first so that a replayed batch is never deduplicated against its own patients.
        batch.add_to(counts_table, compute_increments)
        batch.add_to(patients_table)

    run_stream(cases, upsert_batch, output_dir, every)
    return counts_table.read()


@job
def stream_ward_movements(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update daily admission, transfer and discharge counts per location from the encounter stream."""
    encounters = read_table_stream(spark, data_dir, "encounter", files_per_batch)
    return keep_ward_movements(
        encounters, Records(spark, data_dir), resolve_output_dir(spark, output), every
    )


@job
def stream_reportable_diagnoses(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Keep the daily counts of reportable diagnoses and their patients current as observations arrive."""
    obs = read_table_stream(spark, data_dir, "obs", files_per_batch)
    return stream_diagnosis_counts(
        obs, Records(spark, data_dir), resolve_output_dir(spark, output), every
    )
