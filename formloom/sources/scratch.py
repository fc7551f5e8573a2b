"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formloom.sources.files import FileSystemClient
from formloom.sources.tables import local_table

BROADCAST_LIMIT_SETTING = "spark.formloom.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

_RUN_ID = uuid4().hex
_run_folders: set[str] = set()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="formloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder. It is deleted when this process exits."""
    run_folder = f"{shared_folder(spark).rstrip('/')}/formloom-{_RUN_ID}"
    if run_folder not in _run_folders:
        fs = FileSystemClient(spark, run_folder)
        fs.make_folder(run_folder)
        fs.system.deleteOnExit(fs.hadoop_path(run_folder))
        _run_folders.add(run_folder)
    return f"{run_folder}/{prefix}-{uuid4().hex}"


@contextmanager
def staging_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary staging folder and delete it when the context exits."""
    folder = new_scratch_folder(spark, "staging")
    try:
        yield folder
    finally:
        fs = FileSystemClient(spark, folder)
        fs.system.delete(fs.hadoop_path(folder), True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage so consumers do not recompute it."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame) -> DataFrame:
    """Write rows to Parquet and read them back. Use instead of :func:`checkpoint` in loops.

    A checkpoint inherits its plan's size estimate, and each join multiplies estimates. After a
    dozen iterations they reach millions of digits and stall the planner. A file scan resets the
    estimate to the actual size.
    """
    folder = new_scratch_folder(rows.sparkSession, "scratch")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def broadcast_if_small(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a broadcast join if ``size_bytes`` is within the threshold, else a sort-merge join.

    In a sort-merge join, adaptive query execution splits skewed partitions.
    """
    threshold = rows.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    return rows.hint("broadcast" if size_bytes <= int(threshold) else "merge")


def local_lookup(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a lookup DataFrame from driver-side metadata, with a broadcast hint if it is small."""
    return broadcast_if_small(local_table(spark, rows, schema), len(repr(rows)))


class SizedDataFrame:
    """A checkpointed DataFrame with a size estimate that decides whether it is safe to broadcast.

    If the join needs only some columns, pass ``columns`` to limit the estimate to those.
    """

    def __init__(self, rows: DataFrame, columns: Sequence[str] = ("*",)) -> None:
        self.rows = checkpoint(rows)
        self._columns = columns
        total_bytes = F.sum(F.octet_length(F.to_json(F.struct(*columns))))
        self.size: int = self.rows.agg(total_bytes).first()[0] or 0

    def side(self, derived_df: DataFrame | None = None) -> DataFrame:
        """Return the measured columns, or a subset or aggregate of them, with a join hint."""
        lookup_df = (
            self.rows.select(*self._columns) if derived_df is None else derived_df
        )
        return broadcast_if_small(lookup_df, self.size)


def as_lookup(rows: DataFrame) -> DataFrame:
    """Materialize an aggregate for use as the lookup side of a skewed join.

    Joining an aggregate directly fixes the partitioning on its keys, so Spark cannot split skewed
    partitions. Once materialized, it is either broadcast or shuffled in a way that can be split.
    """
    return SizedDataFrame(rows).side()
