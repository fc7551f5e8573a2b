"""Read streaming feeds and apply each micro-batch to a namespace exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from formloom.errors import CommitConflict
from formloom.session import filled_in
from formloom.sources.tables import DELIVERY_SCHEMA
from formloom.sources.warehouse import Namespace, Table

# Deliveries can arrive months late, so state is never evicted and must be stored on disk.
STATE_SETTINGS: Mapping[str, str] = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No job uses a watermark, so no-data micro-batches are unnecessary.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# Maximum bytes of input files per micro-batch when processing a backlog.
DEFAULT_BATCH_BYTES = 64 * 1024**3

ApplyBatch = Callable[[DataFrame, int], Mapping[str, Table]]


def read_feed(
    spark: SparkSession, folder: str, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Return a streaming DataFrame of deliveries from the Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(DELIVERY_SCHEMA)
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(folder)


def deduplicate_stream(stream: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key, keeping one state row per key.

    Spark's streaming deduplication does no partial aggregation before the shuffle, and no built-in
    operator can add one without its own state. Each Arrow batch is therefore deduplicated first,
    so that a heavily duplicated key cannot overload a single task.
    """
    key_names = list(key_columns)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices = pa.array(range(len(batch)), pa.int64())
            keys = pa.table(batch.select(key_names)).append_column("place", row_indices)
            first_indices = keys.group_by(key_names, use_threads=False).aggregate(
                [("place", "min")]
            )
            yield batch.take(first_indices["place_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        key_names
    )


def start(
    stream: DataFrame,
    namespace: Namespace,
    apply_batch: ApplyBatch,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that commits the tables returned by ``apply_batch`` for each micro-batch.

    The batch id is committed with the tables, so a batch that Spark replays is not applied twice.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_committed_id = namespace.marks.get("batch", -1)
        if batch_id > last_committed_id:
            namespace.commit(apply_batch(batch_df, batch_id), {"batch": batch_id})
        elif batch_id == last_committed_id:
            # Stateful operators only save their state when their output is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise CommitConflict(
                f"the tables in {namespace.path} are ahead of the stream's progress"
            )

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with filled_in(stream.sparkSession, STATE_SETTINGS):
        return writer.option(
            "checkpointLocation", f"{namespace.path}/_progress"
        ).start()
