"""Task-side file I/O on shared storage, for formats that Spark has no writer for.

Each task attempt writes its own files. Only files from the attempt that Spark commits are listed in the
manifest table, so retries and executor failures never drop or duplicate rows.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from wardbook.sources.files import HadoopPath

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def qualify_uri(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI that resolves identically on every node."""
    return quote(HadoopPath(spark, path).qualified(), safe="/:@")


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Open a hidden temporary file for writing and rename it to `uri` on success."""
    fs, path = _resolve_filesystem(uri)
    parent_dir, name = posixpath.split(path)
    fs.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{name}.draft"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    fs.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


def map_array(uri: str, dtype: str, start: int, count: int) -> np.ndarray:
    """Return a slice of a flat binary array, memory-mapped if local and otherwise fetched with one range read."""
    fs, path = _resolve_filesystem(uri)
    item_size = np.dtype(dtype).itemsize
    if isinstance(fs, LocalFileSystem):
        return np.memmap(path, dtype, "r", start * item_size, (count,))
    with fs.open_input_file(path) as file:
        return np.frombuffer(file.read_at(count * item_size, start * item_size), dtype)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}")
