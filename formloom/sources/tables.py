"""Input tables and their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from formloom.functions.times import timestamp_ntz_literal

DELIVERY_SCHEMA = "load_id bigint, sender string, loaded_at timestamp_ntz, raw string"
DELIVERY_COLUMNS = ("load_id", "sender", "loaded_at", "raw")

SCHEMAS: Mapping[str, str] = {
    "award_versions": DELIVERY_SCHEMA,
    "proposal_versions": DELIVERY_SCHEMA,
    "migrated_award_versions": DELIVERY_SCHEMA,
    "warehouse_schemas": "schema_name string, created_at timestamp_ntz",
    "warehouse_columns": (
        "table_schema string, table_name string, column_name string, ordinal_position int,"
        " data_type string, column_comment string"
    ),
    "tenant_history": (
        "change_id bigint, tenant_id string, changed_at timestamp_ntz, status string, tier string"
    ),
    "sponsors": "sponsor_id string, sponsor_name string, sponsor_kind string",
    "org_units": "unit_id string, tenant_id string, parent_unit_id string, unit_name string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a folder."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def as_deliveries(df: DataFrame) -> DataFrame:
    """Conform any DataFrame with a ``raw`` JSON string column to the delivery schema.

    A missing ``load_id`` defaults to a hash of ``raw``, so identical payloads count as one delivery.
    """
    defaults = {
        "load_id": F.xxhash64("raw"),
        "sender": F.lit(None).cast("string"),
        "loaded_at": F.lit(None).cast("timestamp_ntz"),
    }
    missing_columns = {
        name: value for name, value in defaults.items() if name not in df.columns
    }
    return df.withColumns(missing_columns).select(*DELIVERY_COLUMNS)


def loaded_between(
    raw_df: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Filter deliveries to ``start <= loaded_at < end``. Both bounds are optional."""
    if start is not None:
        raw_df = raw_df.where(F.col("loaded_at") >= timestamp_ntz_literal(start))
    if end is not None:
        raw_df = raw_df.where(F.col("loaded_at") < timestamp_ntz_literal(end))
    return raw_df


def local_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from driver-side metadata, using Arrow to avoid starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
