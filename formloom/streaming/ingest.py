"""Exactly-once ingestion of deliveries into the raw table, and feed health monitoring."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from formloom.config import AWARD, Product
from formloom.functions.keys import surrogate_key
from formloom.functions.times import SECONDS_PER_DAY, seconds_between
from formloom.operators.documents import is_accepted, parse_deliveries, parse_documents
from formloom.sources.tables import DELIVERY_COLUMNS, DELIVERY_SCHEMA
from formloom.sources.warehouse import UNIQUE_TEXT_OPTIONS, Namespace, Table
from formloom.streaming.runner import DEFAULT_BATCH_BYTES, deduplicate_stream, start

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def read_delivery_files(
    spark: SparkSession, folder: str, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Read the JSON Lines files arriving in a folder as a stream of deliveries.

    Corrupt records are preserved in the ``bad_line`` column.
    """
    return (
        spark.readStream.schema(f"{DELIVERY_SCHEMA}, bad_line string")
        .option("columnNameOfCorruptRecord", "bad_line")
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("maxBytesPerTrigger", batch_bytes)
        .json(folder)
    )


def ingest(
    records_df: DataFrame,
    namespace: Namespace,
    product: Product = AWARD,
    every: str | None = None,
) -> StreamingQuery:
    """Append valid documents to ``raw`` and rejected records to ``quarantine`` with a ``reason``.

    Deliveries are deduplicated by ID across all input files.
    """
    if "bad_line" not in records_df.columns:
        records_df = records_df.withColumn("bad_line", F.lit(None).cast("string"))
    is_malformed = F.expr(
        "bad_line IS NOT NULL OR load_id IS NULL OR loaded_at IS NULL"
    )
    payload = F.coalesce("bad_line", "raw")
    flagged_df = records_df.withColumns(
        {"raw": payload, "broken": F.when(is_malformed, F.xxhash64(payload))}
    )

    def process_batch(batch_df: DataFrame, _: int) -> dict[str, Table]:
        reason = F.when(F.isnotnull("broken"), "bad_record").when(
            ~is_accepted(), F.col("verdict")
        )
        validated_df = parse_deliveries(batch_df, product).select(
            *DELIVERY_COLUMNS, reason.alias("reason")
        )
        routed_df = validated_df.withColumn(
            "destination", F.expr("if(reason IS NULL, 'raw', 'quarantine')")
        )
        schemas = {
            "raw": validated_df.drop("reason").schema,
            "quarantine": validated_df.schema,
        }
        staged_tables = namespace.warehouse.write_many(
            namespace.name, routed_df, "destination", schemas, **UNIQUE_TEXT_OPTIONS
        )
        return {
            name: namespace.extended(name, replace(staged_tables[name], schema=schema))
            for name, schema in schemas.items()
        }

    return start(
        deduplicate_stream(flagged_df.drop("bad_line"), ["load_id", "broken"]),
        namespace,
        process_batch,
        every,
    )


def monthly_ingest_summary(namespace: Namespace) -> DataFrame:
    """Summarize the records written by :func:`ingest` per load month and sender."""
    ingested_df = namespace.read("raw").unionByName(
        namespace.read("quarantine"), allowMissingColumns=True
    )
    return ingested_df.groupBy(
        F.trunc("loaded_at", "month").alias("load_month"), "sender"
    ).agg(
        F.count_if(F.isnull("reason")).alias("documents"),
        F.count("reason").alias("quarantined"),
        F.expr("sum(if(reason IS NULL, octet_length(raw), 0))").alias("raw_bytes"),
    )


def keep_distinct_documents(
    feed: DataFrame,
    namespace: Namespace,
    product: Product = AWARD,
    every: str | None = None,
) -> StreamingQuery:
    """Append documents to ``documents``, deduplicated by raw payload regardless of delivery ID.

    The state store holds a hash of each document rather than its full payload.
    """
    documents_df = parse_documents(feed, product).select(
        surrogate_key("raw").alias("raw_hash"),
        "tenant_id",
        product.id_column,
        "version",
        "load_id",
        "raw",
    )

    def process_batch(batch_df: DataFrame, _: int) -> dict[str, Table]:
        return {"documents": namespace.appended("documents", batch_df)}

    return start(
        deduplicate_stream(documents_df, ["raw_hash"]), namespace, process_batch, every
    )


def watch_feed_health(
    feed: DataFrame,
    namespace: Namespace,
    product: Product = AWARD,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``feed_health``: total, rejected and late delivery counts per sender and day.

    Backlog files may be read out of order, so daily aggregates are never finalized.
    """
    lag = F.when(
        is_accepted(), seconds_between(F.col("update_date"), F.col("loaded_at"))
    )
    deliveries_df = parse_deliveries(feed, product).select(
        "load_id",
        "sender",
        F.to_date("loaded_at").alias("day"),
        (~is_accepted()).alias("rejected"),
        lag.alias("lag"),
    )
    daily_metrics_df = (
        deduplicate_stream(deliveries_df, ["load_id"])
        .groupBy("sender", "day")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_if("rejected").alias("rejected"),
            F.count_if(F.col("lag") > SECONDS_PER_DAY).alias("late"),
            F.max("lag").cast("double").alias("max_lag_seconds"),
        )
    )

    def process_batch(updates_df: DataFrame, _: int) -> dict[str, Table]:
        return {
            "feed_health": namespace.upserted(
                "feed_health", updates_df, ["sender", "day"]
            )
        }

    return start(daily_metrics_df, namespace, process_batch, every, "update")
