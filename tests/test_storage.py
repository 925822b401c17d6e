"""Tests for report output, partitioned tables, scratch directories and exports."""

import shutil
from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import rows
from tests.interruptions import Interrupted, fail_before_commit
from wardbook import Period
from wardbook.cli import main
from wardbook.plans.export import NOTE_HEADINGS, MonthlyExport, report_export
from wardbook.reports.inpatient.occupancy import length_of_stay
from wardbook.reports.inpatient.worklist import admission_worklist
from wardbook.reports.morbidity.sheets import morbidity_by_day
from wardbook.reports.visits.counts import visit_counts
from wardbook.sources.filed_table import (
    MAX_VERSIONS,
    MergeSpec,
    FiledTable,
    partition_by_id_range,
)
from wardbook.sources.files import HadoopPath
from wardbook.sources.schemas import SchemaError
from wardbook.sources.scratch import materialize, new_scratch_dir
from wardbook.sources.sinks import ReportBundle, publish

# Synthetic notes covering the values that CSV writers tend to corrupt.
EDGE_CASE_NOTES = [
    None,
    "",
    "NULL",
    "null",
    " padded ",
    "\t",
    "a\r\nb",
    "a\rb",
    "ends\r",
    "\n",
    '"',
    '""',
    "\\",
    '\\"',
    "\\N",
    'a,"b"\\',
    "\x00",
    "\ufeffmark",
    "#remark",
    "😀 རྫོང་ཁ",
    "\u2028",
    "long " * 20_000,
]


def read_written_rows(folder):
    return [
        row
        for file in sorted(folder.glob("part-*"))
        for row in pq.read_table(file).to_pylist()
    ]


@pytest.mark.parametrize(
    ("job", "keys"),
    [
        (visit_counts, ["display_order"]),
        (length_of_stay, ["admitted_at", "patient_id"]),
        (admission_worklist, ["ward"]),
    ],
)
def test_reports_are_written_sorted_with_nulls_first(
    spark, sample_dir, tmp_path, job, keys
):
    result_df = job(spark, sample_dir, output=tmp_path)
    sort_keys = [
        [(row[key] is not None, row[key]) for key in keys]
        for row in read_written_rows(tmp_path)
    ]
    assert sort_keys == sorted(sort_keys) and len(sort_keys) == result_df.count() > 1


def test_morbidity_report_is_partitioned_by_month(spark, small_dir, tmp_path):
    morbidity_by_day(
        spark, small_dir, Period("2019-01-01", "2019-02-28").months(), tmp_path
    )
    assert sorted(folder.name for folder in tmp_path.glob("month=*")) == [
        "month=2019-01-01",
        "month=2019-02-01",
    ]


def test_publish_infers_format_from_path_and_encodes_csv_arrays_as_json(
    spark, tmp_path
):
    report_df = spark.sql("SELECT 1 AS id, array('a', 'b') AS drugs")
    assert rows(publish(report_df, tmp_path / "sheet.csv")) == [(1, '["a","b"]')]
    assert rows(publish(report_df, tmp_path / "sheet.json")) == [(1, ["a", "b"])]
    assert sorted(file.suffix for file in tmp_path.glob("*/part-*")) == [
        ".csv",
        ".json",
    ]


def test_existing_files_are_not_overwritten(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        publish(spark.range(1), tmp_path)
    with pytest.raises(FileExistsError):
        HadoopPath(spark, tmp_path / "keep.txt").create_text("theirs")
    assert (tmp_path / "keep.txt").read_text() == "mine"


@pytest.mark.parametrize(
    ("data_type", "values"), [("string", [None, "", "a"]), ("bigint", [None, 1, 2])]
)
def test_single_column_csv_preserves_null_rows(spark, tmp_path, data_type, values):
    data = [(value,) for value in values]
    assert (
        rows(
            publish(
                spark.createDataFrame(data, f"only {data_type}"), tmp_path / "lines.csv"
            )
        )
        == data
    )
    assert spark.read.csv(str(tmp_path / "lines.csv"), header=True).count() == 3


def test_publish_after_crash_discards_leftover_task_output(spark, tmp_path):
    publish(spark.range(3), tmp_path / "first")
    shutil.copytree(
        tmp_path / "first",
        tmp_path / "crashed/_temporary/0/task_202001010000_0001_m_000000",
    )
    assert rows(publish(spark.range(3), tmp_path / "crashed")) == [(0,), (1,), (2,)]


def test_interrupted_report_bundle_resumes_only_for_same_subject(spark, tmp_path):
    with pytest.raises(Interrupted), ReportBundle(spark, tmp_path, "March") as bundle:
        bundle.publish(spark.range(1), "first")
        raise Interrupted
    with pytest.raises(FileExistsError, match="March"):
        ReportBundle(spark, tmp_path, "April")
    with ReportBundle(spark, tmp_path, "March") as bundle:
        assert [
            bundle.publish(spark.range(2), name).count() for name in ("first", "second")
        ] == [1, 2]
    with pytest.raises(FileExistsError):
        ReportBundle(spark, tmp_path, "March")


def test_scratch_files_are_written_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    def make_stub_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert new_scratch_dir(make_stub_session("local[2]")).startswith("file://")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_dir(make_stub_session("yarn"))


def make_counter_table(spark, folder):
    return FiledTable(
        spark, folder, "id bigint, n bigint", partition_by_id_range("id", width=10)
    )


def add(spark, folder, changes, progress):
    def merge_counts(existing_df, incoming_df):
        return (
            existing_df.union(incoming_df)
            .groupBy("id")
            .agg(F.sum("n").alias("n"))
            .where("n <> 0")
        )

    make_counter_table(spark, folder).merge(
        spark.createDataFrame(changes, "id bigint, n bigint"), merge_counts, progress
    )


def test_merge_upserts_and_deletes_only_in_affected_partitions(spark, tmp_path):
    add(spark, tmp_path, [(1, 1), (11, 1), (21, 1)], "first")
    table = make_counter_table(spark, tmp_path)
    previous_df = table.read()
    previous_folders = table.folders()
    add(spark, tmp_path, [(1, 4), (2, 1), (11, -1), (31, 1)], "second")

    assert rows(table.read()) == [(1, 5), (2, 1), (21, 1), (31, 1)]
    assert rows(previous_df) == [(1, 1), (11, 1), (21, 1)]
    assert (table.progress, sorted(table.parts())) == ("second", ["0", "2", "3"])
    assert table.folders(["2"]) == previous_folders[2:]
    assert table.superseded() == previous_folders[:2]


def test_small_appends_are_compacted_without_rewriting_large_partition(spark, tmp_path):
    table = FiledTable(
        spark,
        tmp_path,
        "id bigint, n bigint",
        partition_by_id_range("id"),
        MergeSpec(["id"], {"n": "sum(n)"}),
    )
    for batch_size in (20_000, *[1] * (MAX_VERSIONS + 1)):
        table.add(spark.range(batch_size).selectExpr("id", "1L AS n"))
    assert len(table.folders()) == 3
    assert spark.read.parquet(str(tmp_path)).count() == 20_000 + MAX_VERSIONS + 2
    stored_df = FiledTable.for_reading(spark, tmp_path).read()
    assert rows(stored_df.groupBy("n").count()) == [(1, 19_999), (MAX_VERSIONS + 2, 1)]


def test_table_can_be_read_and_listed_without_explicit_schema(spark, tmp_path, capsys):
    for batch_id in range(1, 6):
        add(spark, tmp_path, [(1, 1)], batch_id)
        table = FiledTable.for_reading(spark, tmp_path)
        assert (table.progress, rows(table.read())) == (batch_id, [(1, batch_id)])

    main(["table", str(tmp_path)])
    assert capsys.readouterr().out.split() == table.folders()
    main(["table", str(tmp_path), "--superseded"])
    assert len(capsys.readouterr().out.split()) == 4
    with pytest.raises(FileNotFoundError):
        FiledTable.for_reading(spark, tmp_path / "nothing")


def test_table_rejects_schema_mismatch(spark, tmp_path):
    add(spark, tmp_path, [(1, 1)], 0)
    with pytest.raises(SchemaError, match="other columns"):
        FiledTable(spark, tmp_path, "id bigint", partition_by_id_range("id")).replace(
            spark.range(1)
        )


def test_merge_failure_before_commit_leaves_table_unchanged(spark, tmp_path):
    add(spark, tmp_path, [(1, 1)], 0)
    with fail_before_commit(), pytest.raises(Interrupted):
        add(spark, tmp_path, [(1, 1)], 1)
    assert (
        rows(make_counter_table(spark, tmp_path).read()),
        make_counter_table(spark, tmp_path).progress,
    ) == ([(1, 1)], 0)
    add(spark, tmp_path, [(1, 1)], 1)
    assert rows(make_counter_table(spark, tmp_path).read()) == [(1, 2)]


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_export_round_trip_preserves_notes(hospital, tmp_path, file_format):
    for note in EDGE_CASE_NOTES:
        hospital.obs(None, "Consultation Note", note, at="2019-03-10 02:30:00.000123")
    notes_df = hospital.records().obs.select(*NOTE_HEADINGS)
    export = MonthlyExport(
        hospital.spark,
        tmp_path,
        notes_df.schema,
        "obs_datetime",
        file_format,
        NOTE_HEADINGS,
    )
    export.save(notes_df, Period.month(2019, 3))
    assert rows(export.read()) == rows(notes_df)


def test_reexport_overwrites_only_requested_months(hospital, tmp_path):
    note_ids = [
        hospital.obs(None, "Consultation Note", "old", at=f"2019-0{month}-05")
        for month in (1, 2, 3)
    ]
    report_export(hospital.spark, hospital.data_dir(), output=tmp_path)
    for note_id in note_ids:
        hospital.row("obs", note_id).update(
            value_text="new", voided=note_id == note_ids[2]
        )
    summary_df = report_export(
        hospital.spark,
        hospital.data_dir(),
        Period("2019-02-01", "2019-03-31"),
        tmp_path,
    )
    assert set(rows(summary_df, "month", "row_count")) == {(date(2019, 2, 1), 1)}

    schema = hospital.records().obs.select(*NOTE_HEADINGS).schema
    export = MonthlyExport(
        hospital.spark, f"{tmp_path}/csv", schema, "obs_datetime", "csv", NOTE_HEADINGS
    )
    assert rows(export.read(), "obs_id", "value_text") == [(1, "old"), (2, "new")]
    assert (
        next(tmp_path.glob("csv/*/*.csv"))
        .read_text()
        .startswith("Observation,Patient,Recorded At,Note\n")
    )
    for file_format in ("json", "parquet"):
        direct_read_df = hospital.spark.read.load(
            f"{tmp_path}/{file_format}", file_format
        )
        assert rows(direct_read_df, "obs_id", "value_text") == [(1, "old"), (2, "new")]
    with pytest.raises(ValueError, match="whole months"):
        report_export(
            hospital.spark,
            hospital.data_dir(),
            Period("2019-02-01", "2019-02-10"),
            tmp_path,
        )
