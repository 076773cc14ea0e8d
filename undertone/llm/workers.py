"""Helpers for running Python on executors: distributing code and files, and limiting the size of text batches."""

from __future__ import annotations

import hashlib
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from undertone.plans.reuse import new_scratch_folder
from undertone.sources.files import HadoopFolder

Batches = Iterator[pa.RecordBatch]

MAX_FILE_BYTES = 256 << 20
_SLICE_BYTES = 4 << 20


def distribute_file(spark: SparkSession, content: bytes) -> str:
    """Distribute ``content`` as a file to all current and future executors, and return its ``SparkFiles`` name."""
    return _add_once(spark, content, ".bin", spark.sparkContext.addFile)


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors. No-op if it was already shipped as a zip via ``--py-files``."""
    package = Path(__file__).resolve().parent.parent
    if package.is_dir():
        _add_once(spark, _zip_package(package), ".zip", spark.sparkContext.addPyFile)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this library to the executors, then apply ``func`` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Slice batches so that each ``text`` column holds a few megabytes, plus at most one long text."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        _, starts, counts = np.unique(
            (np.cumsum(sizes) - sizes) // _SLICE_BYTES,
            return_index=True,
            return_counts=True,
        )
        yield from map(batch.slice, starts, counts)


def _add_once(
    spark: SparkSession,
    content: bytes,
    suffix: str,
    register_file: Callable[[str], None],
) -> str:
    if len(content) > MAX_FILE_BYTES:
        raise ValueError(
            f"A file for all executors may have {MAX_FILE_BYTES} bytes, not {len(content)}"
        )
    name = f"undertone-{hashlib.sha256(content).hexdigest()[:24]}{suffix}"
    if not any(path.endswith(name) for path in spark.sparkContext.listFiles):
        register_file(
            HadoopFolder(spark, new_scratch_folder(spark, "file")).add_file(
                name, content
            )
        )
    return name


@cache
def _zip_package(package: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for path in sorted(package.rglob("*.py")):
            archive.write(path, path.relative_to(package.parent))
    return buffer.getvalue()
