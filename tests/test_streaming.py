"""Tests that streaming jobs match batch results however the input is split across files, runs and restarts."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_statement
from tests.interruptions import Interrupted, fail_before_commit
from wardbook.sources.filed_table import FiledTable
from wardbook.streaming.daily_counts import (
    stream_reportable_diagnoses,
    stream_ward_movements,
)
from wardbook.streaming.laboratory import (
    stream_lab_result_upsert,
    stream_pending_lab_orders,
)

STREAMS = {
    stream_lab_result_upsert: ["lab_result"],
    stream_pending_lab_orders: ["lab_result", "clinical_orders"],
    stream_ward_movements: ["encounter"],
    stream_reportable_diagnoses: ["obs"],
}


class StreamingSource:
    """An input directory that receives each of a job's streaming tables as three random splits."""

    def __init__(self, source_dir, folder, table_names):
        self.folder, self._parts = folder, {}
        for static_table in ("visit", "concept"):
            shutil.copy(Path(source_dir) / f"{static_table}.parquet", folder)
        for name in table_names:
            table = pq.read_table(Path(source_dir) / f"{name}.parquet")
            shuffled_indices = random.Random(3).sample(range(len(table)), len(table))
            self._parts[name] = [
                table.take(shuffled_indices[split_id::3]) for split_id in range(3)
            ]
            (folder / f"{name}.parquet").mkdir()

    def deliver(self, *split_ids):
        for name, splits in self._parts.items():
            for split_id in split_ids:
                pq.write_table(
                    splits[split_id],
                    self.folder / f"{name}.parquet" / f"{split_id}.parquet",
                )


@pytest.fixture(params=STREAMS, ids=lambda job: job.__name__)
def job(request):
    return request.param


@pytest.fixture
def inbox(job, scrambled_dir, tmp_path_factory):
    return StreamingSource(
        scrambled_dir, tmp_path_factory.mktemp("inbox"), STREAMS[job]
    )


def test_stream_recovers_from_failure_before_commit(
    spark, job, inbox, scrambled_dir, tmp_path
):
    assert job(spark, inbox.folder, tmp_path).isEmpty()
    inbox.deliver(0, 1)
    with fail_before_commit(after=1), pytest.raises(StreamingQueryException):
        job(spark, inbox.folder, tmp_path, files_per_batch=1)
    inbox.deliver(2)
    assert_matches_statement(
        job(spark, inbox.folder, tmp_path, files_per_batch=1), job, scrambled_dir
    )


def test_replaying_committed_batch_is_idempotent(
    spark, job, inbox, scrambled_dir, tmp_path, monkeypatch
):
    original_add = FiledTable.add

    def add_then_crash(*args):
        original_add(*args)
        raise Interrupted

    inbox.deliver(0, 1, 2)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(FiledTable, "add", add_then_crash)
        job(spark, inbox.folder, tmp_path, files_per_batch=2)
    job(spark, inbox.folder, tmp_path, files_per_batch=2)
    assert_matches_statement(job(spark, inbox.folder, tmp_path), job, scrambled_dir)


def test_stream_writes_incrementally_and_fails_on_lost_checkpoint(
    spark, job, inbox, tmp_path
):
    def count_rows_on_disk():
        return sum(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("kept/**/part-*.parquet")
        )

    inbox.deliver(0, 1, 2)
    job(spark, inbox.folder, tmp_path / "kept")
    initial_count = count_rows_on_disk()
    input_dir = inbox.folder / f"{STREAMS[job][0]}.parquet"
    pq.write_table(
        pq.read_table(input_dir / "0.parquet")[:20], input_dir / "late.parquet"
    )
    job(spark, inbox.folder, tmp_path / "kept")
    assert count_rows_on_disk() - initial_count <= 20 < initial_count

    shutil.copytree(
        tmp_path / "kept",
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("_progress"),
    )
    with pytest.raises(StreamingQueryException, match="cannot take batch 0"):
        job(spark, inbox.folder, tmp_path / "restored")
