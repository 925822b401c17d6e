"""Test that results are unchanged when workers crash after processing a partition but before reporting success."""

import multiprocessing
import os
from concurrent.futures import ProcessPoolExecutor
from unittest import mock

from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from tests.compare import rows
from wardbook import build_session
from wardbook.llm import queries
from wardbook.llm.token_files import read_manifest
from wardbook.llm.warc import read_index
from wardbook.session import run_concurrently


def results(spark, data_dir, folder):
    jobs = [
        (queries.token_stream, f"{folder}/tokens"),
        (queries.web_archive, f"{folder}/archive"),
        (queries.near_duplicates,),
        (queries.packed_pieces,),
    ]
    return run_concurrently(
        spark, lambda job, *args: rows(job(spark, data_dir, *args)), jobs
    )


def results_with_dying_workers(data_dir, folder):
    """Run the jobs, crashing the worker on the first attempt of every mapInArrow task.

    Must run in a separate process because the shared test SparkSession does not retry tasks.
    """
    original_map_in_arrow = DataFrame.mapInArrow

    def map_in_arrow_with_crash(df, func, schema):
        def crash_on_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                os._exit(1)

        return original_map_in_arrow(df, crash_on_first_attempt, schema)

    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.checkpoint.dir": f"{folder}/work",
        "spark.log.level": "OFF",
    }
    with build_session("local[3,2]", spark_conf) as spark, mock.patch.object(
        DataFrame, "mapInArrow", map_in_arrow_with_crash
    ):
        return results(spark, data_dir, folder)


def test_task_retries_after_worker_crashes_produce_same_results(
    spark, small_dir, tmp_path
):
    retry_dir = tmp_path / "harmed"
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        retry_future = pool.submit(results_with_dying_workers, small_dir, retry_dir)
        expected = results(spark, small_dir, tmp_path / "unharmed")
    assert all(expected) and retry_future.result() == expected

    shard_count = read_manifest(spark, f"{retry_dir}/tokens").count()
    bundle_count = (
        read_index(spark, f"{retry_dir}/archive").select("bundle").distinct().count()
    )
    assert len(list(retry_dir.glob("tokens/*.tokens"))) == 2 * shard_count
    assert len(list(retry_dir.glob("archive/*.warc.zst"))) == 2 * bundle_count
