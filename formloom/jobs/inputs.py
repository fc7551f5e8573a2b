"""Helpers for reading job inputs and opening the warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from formloom.config import AWARD, Product
from formloom.operators.documents import parse_documents
from formloom.operators.model import Model
from formloom.sources.scratch import new_scratch_folder
from formloom.sources.tables import loaded_between, read_table
from formloom.sources.warehouse import Warehouse

# Incremental jobs resume from the state in their store. If the store has no previous run, they
# first run an initial load of the deliveries before this cutoff.
LAST_RUN = datetime(2024, 7, 1)


def deliveries(
    spark: SparkSession,
    data_dir: str,
    product: Product = AWARD,
    before: datetime | None = None,
) -> DataFrame:
    """Read a product's raw table, optionally limited to rows loaded before a cutoff."""
    return loaded_between(
        read_table(spark, data_dir, f"{product.name}_versions"), end=before
    )


def documents(
    spark: SparkSession,
    data_dir: str,
    product: Product = AWARD,
    before: datetime | None = None,
) -> DataFrame:
    return parse_documents(deliveries(spark, data_dir, product, before), product)


def award_model(
    spark: SparkSession, data_dir: str, before: datetime | None = None
) -> Model:
    return Model(documents(spark, data_dir, before=before))


def open_warehouse(spark: SparkSession, store: str | None) -> Warehouse:
    """Open the warehouse at ``store``, defaulting to a per-run scratch directory for dry runs."""
    return Warehouse(spark, store or new_scratch_folder(spark, "warehouse"))
