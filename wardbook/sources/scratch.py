"""Scratch directories on storage shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the process-wide temporary directory, which is removed on exit."""
    return tempfile.TemporaryDirectory(prefix="wardbook-", ignore_cleanup_errors=True)


def new_scratch_dir(spark: SparkSession) -> str:
    """A new path under `spark.checkpoint.dir`. Only a local session may leave that setting out."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] not in (
            "local",
            "local-cluster",
        ):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = f"file://{_get_local_temp_dir().name}"
    return f"{root.rstrip('/')}/wardbook-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return `output` if given, otherwise a new scratch directory."""
    return str(output) if output else new_scratch_dir(spark)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch directory and read them back, to truncate lineage and survive executor loss."""
    scratch_dir = new_scratch_dir(rows.sparkSession)
    rows.write.parquet(scratch_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir)


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized DataFrame and its row count, observed during the write to avoid an extra job."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, count("*").alias("rows")))
    return materialized_df, observation.get["rows"]
