"""SparkSession creation and default settings for formloom jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that can be changed in a running session.
TUNING_SETTINGS: Mapping[str, str] = {
    # Split skewed join partitions even when that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Form JSON compresses about tenfold, so even a few megabytes of Parquet are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # Variant values are always read whole, so shredding into typed subcolumns only adds overhead.
    "spark.sql.variant.inferShreddingSchema": "false",
    "spark.sql.variant.pushVariantIntoScan": "false",
}

# Settings that must be applied before a session starts.
STARTUP_SETTINGS: Mapping[str, str] = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A build generates code for every tenant's tables, which exceeds the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply the settings that are not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def filled_in(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Call :func:`apply_default_settings` on entry and unset the applied settings on exit."""
    applied_keys = apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("formloom").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_default_settings(spark, TUNING_SETTINGS)
    return spark
