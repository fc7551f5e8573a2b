"""Helpers for running NumPy and Arrow code on bounded-size batches in Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from formloom.llm.arrays import slices_by_weight
from formloom.sources.files import FileSystemClient
from formloom.sources.scratch import new_scratch_folder

Batches = Iterator[pa.RecordBatch]

MEGABYTE = 1 << 20

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so they can import it without installing it."""
    if spark.sparkContext in _shipped_contexts:
        return
    package = Path(__file__).resolve().parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in sorted(package.rglob("*.py")):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    fs = FileSystemClient(spark, new_scratch_folder(spark, "code"))
    path = f"{fs.root}/formloom-{uuid4().hex}.zip"
    stream = fs.system.create(fs.hadoop_path(path), False)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def stream_groups(
    df: DataFrame,
    key: str,
    func: Callable[[Batches], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to the Arrow batches of each group."""
    ship_library(df.sparkSession)

    # Spark infers from these type hints that it can pass each group as an iterator of batches.
    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)

    return df.groupBy(key).applyInArrow(process_group, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each ``key`` group as one Arrow table. Callers must bound group size."""
    return stream_groups(
        df, key, lambda batches: func(pa.Table.from_batches(batches)), schema
    )


def iter_text_chunks(
    batches: Batches, chunk_bytes: int
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield ids and texts in chunks of about ``chunk_bytes``, without splitting documents."""
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        texts = batch["text"]
        for chunk in slices_by_weight(
            pc.binary_length(texts).to_numpy() + 1, chunk_bytes
        ):
            yield doc_ids[chunk], texts[chunk]
