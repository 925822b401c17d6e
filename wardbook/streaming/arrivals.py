"""Stream a table's files and append each micro-batch to a stored table exactly once.

Records can arrive weeks late and none may be dropped, so there is no watermark and streaming state would grow
without bound. The target table holds the state instead: each batch is reduced to partial aggregates that can
be merged in any order, and only those are written.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wardbook.sources.filed_table import FiledTable
from wardbook.sources.files import HadoopPath
from wardbook.sources.schemas import TABLE_SCHEMAS


def read_table_stream(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream. The braces make the path a glob, so it can match a directory or a single file."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark ignores files over a week older than the newest one, which could skip restored files.
    return reader.option("maxFileAge", "36500d").parquet(
        f"{data_dir}/{{{table}.parquet}}"
    )


class MicroBatch(NamedTuple):
    """A micro-batch's rows, with its streaming query id (`stream`) and batch id (`number`)."""

    rows: DataFrame
    stream: str
    number: int

    def is_new_to(self, table: FiledTable) -> bool:
        """Return whether this batch is not yet committed to `table`. Spark may replay the last batch on restart.

        Any other gap or overlap means the stream's checkpoint does not match the table's, and raises `ValueError`.
        """
        checkpoint = table.progress or {"stream": self.stream, "batch": -1}
        if checkpoint["stream"] != self.stream or self.number - checkpoint[
            "batch"
        ] not in (0, 1):
            raise ValueError(
                f"the table stands at {checkpoint}, and cannot take batch {self.number} of {self.stream}"
            )
        return self.number > checkpoint["batch"]

    def add_to(
        self,
        table: FiledTable,
        aggregate_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append the batch to `table` exactly once, applying `aggregate_fn` first if given."""
        if self.is_new_to(table):
            table.add(
                aggregate_fn(self.rows) if aggregate_fn else self.rows,
                {"stream": self.stream, "batch": self.number},
            )


def run_stream(
    stream_df: DataFrame,
    handler: Callable[[MicroBatch], None],
    output_dir: str,
    interval: str | None = None,
) -> None:
    """Process all new data since the last run and return, or keep running with a trigger `interval` if given."""
    checkpoint_dir = HadoopPath(stream_df.sparkSession, f"{output_dir}/_progress")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(
            MicroBatch(
                batch_df,
                json.loads((checkpoint_dir / "metadata").read_text())["id"],
                batch_id,
            )
        )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", str(checkpoint_dir)
    )
    query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
