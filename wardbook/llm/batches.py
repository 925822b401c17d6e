"""Utilities for running numpy and Arrow code on size-limited batches inside Spark tasks."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardbook.llm.arrays import find_run_offsets, chunk_by_weight
from wardbook.llm.shared_files import qualify_uri
from wardbook.sources.files import HadoopPath
from wardbook.sources.scratch import new_scratch_dir

# Vectorised code needs tens of bytes per byte of text, so this keeps its working memory under about 50 MB.
BATCH_BYTES = 1 << 19

Batches = Iterable[pa.RecordBatch]
# One Arrow array, numpy array or list per output column.
Columns = Sequence[pa.Array | np.ndarray | Sequence]

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_ARROW_BATCH_BYTES = 4_000_000

_PACKAGE_DIR = Path(__file__).parents[1]
_CONTEXTS_WITH_PACKAGE: weakref.WeakSet = weakref.WeakSet()


def map_partitions(
    df: DataFrame,
    partition_fn: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `partition_fn` to each partition's batches and cast the columns it yields to `schema`.

    Limits Arrow batches to 4 MB unless the session already sets a limit. With Spark's default of 64 MB,
    every task would hold several batches of that size in off-heap memory.
    """
    spark = df.sparkSession
    _ship_package(spark)
    spark.conf.set(
        _ARROW_BATCH_BYTES_KEY,
        spark.conf.get(_ARROW_BATCH_BYTES_KEY, str(_DEFAULT_ARROW_BATCH_BYTES)),
    )
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        # Workers are reused across tasks. A shared allocator lets Arrow and numpy reuse and release memory.
        pa.set_memory_pool(pa.system_memory_pool())
        for columns in partition_fn(batch for batch in batches if len(batch)):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)
        pa.system_memory_pool().release_unused()

    # `mapInArrow` would parse a dot in a column name as struct field access.
    safe_names = [
        name if name.isidentifier() else f"column {index}"
        for index, name in enumerate(df.columns)
    ]
    return df.toDF(*safe_names).mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `batch_fn` to batches holding about `batch_bytes` of the `text` column, without a shuffle."""
    return map_partitions(
        df,
        lambda batches: map(batch_fn, split_text_batches(batches, batch_bytes)),
        schema,
    )


def split_text_batches(
    batches: Batches, batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds at most `batch_bytes` of `text`. An oversized text gets its own batch."""
    for batch in batches:
        for chunk in chunk_by_weight(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), batch_bytes
        ):
            yield batch[chunk]


def rebatch_by_group(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign batches sorted by `keys` to group boundaries, yielding each batch with its group offsets.

    This lets one vectorised call process many small groups. The caller must bound the group size.
    """
    pending_group = None
    for batch in batches:
        batch = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        offsets = find_run_offsets(*(batch[key].to_numpy() for key in keys))
        pending_group = batch[offsets[-2] :]
        if len(offsets) > 2:
            yield batch[: offsets[-2]], offsets[:-1]
    if pending_group is not None:
        yield pending_group, np.array([0, len(pending_group)])


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to executors once per SparkContext, so only the driver needs it installed."""
    if spark.sparkContext in _CONTEXTS_WITH_PACKAGE or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    archive_path = HadoopPath(spark, f"{new_scratch_dir(spark)}.zip")
    archive_path.create_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(qualify_uri(spark, str(archive_path)))
    _CONTEXTS_WITH_PACKAGE.add(spark.sparkContext)
