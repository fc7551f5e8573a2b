"""Task-side reading and writing of shard files in formats that Spark has no writer for.

Each task attempt writes to unique file names and returns one row per file. Spark commits the rows
of one attempt per task to the folder's manifest, and readers open only the files listed there.
Orphan files from failed or speculative attempts are therefore never read.
"""

from __future__ import annotations

from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formloom.sources.files import FileSystemClient


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path, safe="/:@"))


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its fully qualified URI. Fail if it is not empty."""
    fs_client = FileSystemClient(spark, folder)
    if fs_client.names(fs_client.root):
        raise FileExistsError(f"{folder} is not empty")
    fs_client.make_folder(fs_client.root)
    return fs_client.root


def create_shard(folder: str, index: int, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a shard and return its name and output stream. Names sort by partition and index."""
    name = f"shard-{TaskContext.get().partitionId():07d}-{index:05d}-{uuid4().hex[:12]}{suffix}"
    fs, path = _resolve_filesystem(f"{folder}/{name}")
    return name, fs.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_shard(path: str) -> pa.NativeFile:
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_input_file(fs_path)


def commit_manifest(shards: DataFrame, folder: str) -> DataFrame:
    """Run the tasks that write ``shards``, then commit and return the manifest."""
    shards.write.parquet(f"{folder}/manifest")
    return read_manifest(shards.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per committed file, with its full ``path``.

    The manifest stores file names rather than full paths, so the folder can be moved.
    """
    root = FileSystemClient(spark, folder).root
    shards = spark.read.parquet(f"{root}/manifest")
    return shards.withColumn("path", F.concat(F.lit(f"{root}/"), "name"))


def repartition_by_file(files: DataFrame) -> DataFrame:
    """Repartition a listing to one partition per file, as rows are small but costly to process."""
    return files.repartitionByRange(max(files.count(), 1), "path")
