"""Sessionize each user's save events by inactivity gap.

Spark's session windows sort all of a user's saves in one task, which causes skew: a sync bot can
produce a third of all saves. Instead, saves are bucketed into time slots as long as the gap. Saves
in the same slot always share a session, so only slots are sorted (17,520 half-hour slots a year).

Saves are partitioned by period, a range of slots spanning a week with the default gap. A batch
reads only the partitions that its sessions overlap, so its cost does not grow with the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from formloom.functions.times import epoch_seconds, seconds_between
from formloom.operators.documents import parse_documents
from formloom.sources.across import combine_tables
from formloom.sources.scratch import SizedDataFrame, checkpoint
from formloom.sources.warehouse import DELETED_COLUMN, Namespace, Table
from formloom.streaming.runner import start

_USER_KEY = ["tenant_id", "user_name"]
_SLOTS_PER_PERIOD = 7 * 48


def _affected_session_slots(saves: DataFrame, gap_seconds: int) -> DataFrame:
    """Return the slots of sessions with a new save, each labelled with its session's first slot."""
    user_window = Window.partitionBy(*_USER_KEY).orderBy("slot")
    is_within_gap = (
        seconds_between(F.lag("last").over(user_window), F.col("first")) <= gap_seconds
    )
    return (
        saves.groupBy(*_USER_KEY, "slot")
        .agg(
            F.min("saved").alias("first"),
            F.max("saved").alias("last"),
            F.bool_or("is_new").alias("is_new"),
        )
        .withColumn("opens", F.when(is_within_gap, None).otherwise(F.col("slot")))
        .withColumn("__first_slot", F.max("opens").over(user_window))
        .withColumn(
            "touched",
            F.bool_or("is_new").over(Window.partitionBy(*_USER_KEY, "__first_slot")),
        )
        .filter("touched")
        .select(*_USER_KEY, "slot", "__first_slot")
    )


def _periods_with_neighbours(slots: DataFrame) -> set[int]:
    """Collect the periods of these and adjacent slots. The date range bounds the result size."""
    adjacent_slots = slots.selectExpr("explode(array(slot - 1, slot + 1)) AS slot")
    periods = adjacent_slots.select(
        F.floor(F.col("slot") / _SLOTS_PER_PERIOD)
    ).distinct()
    return {period for (period,) in periods.collect()}


def _gather(
    new: DataFrame, namespace: Namespace, gap_seconds: int
) -> tuple[DataFrame, SizedDataFrame]:
    """Return saves covering every session affected by ``new``, and the slots of those sessions.

    While a session extends into an unread partition, the scanned range is expanded exponentially.
    """
    warehouse = namespace.warehouse
    saves_table = namespace.tables.get("saves") or Table(new.schema)
    periods, radius = _periods_with_neighbours(new), 0
    while True:
        pruned_table = combine_tables(
            (warehouse.part(saves_table, str(p)) for p in periods), new.schema.fields
        )
        candidates_df = warehouse.read(pruned_table).selectExpr("*", "false AS is_new")
        candidates_df = candidates_df.union(new.selectExpr("*", "true"))
        slots = SizedDataFrame(_affected_session_slots(candidates_df, gap_seconds))
        if not (unread_periods := _periods_with_neighbours(slots.rows) - periods):
            return candidates_df, slots
        periods |= {
            period + offset
            for period in unread_periods
            for offset in range(-radius, radius + 1)
        }
        radius = 2 * radius + 1


def track_edit_sessions(
    feed: DataFrame,
    namespace: Namespace,
    every: str | None = None,
    gap_seconds: int = 1800,
) -> StreamingQuery:
    """Start a streaming query that maintains the ``sessions`` table.

    Late saves are never dropped, and a save can merge two sessions. Only sessions with a new save
    are re-aggregated and upserted.
    """
    saves = parse_documents(feed).selectExpr(
        "tenant_id",
        "update_user AS user_name",
        "update_date AS saved",
        "load_id",
        "award_id",
    )
    slot = F.floor(epoch_seconds(F.col("saved")) / gap_seconds).cast("long")
    bucket_columns = {
        "slot": slot,
        "period": F.floor(slot / _SLOTS_PER_PERIOD).cast("string"),
    }

    def apply_batch(batch_df: DataFrame, _: int) -> dict[str, Table]:
        new_saves = checkpoint(batch_df)
        candidates_df, slots = _gather(new_saves, namespace, gap_seconds)
        sessions = (
            candidates_df.join(slots.side(), [*_USER_KEY, "slot"])
            .groupBy(*_USER_KEY, "__first_slot")
            .agg(
                F.min("saved").alias("session_start"),
                F.max("saved").alias("session_end"),
                F.count_distinct("load_id").alias("saves"),
                F.count_distinct("award_id").alias("awards"),
            )
        )
        tombstones_df = slots.rows.filter("slot != __first_slot").selectExpr(
            *_USER_KEY, "slot AS __first_slot", f"true AS {DELETED_COLUMN}"
        )
        changes_df = sessions.unionByName(tombstones_df, allowMissingColumns=True)
        return {
            "saves": namespace.appended(
                "saves", new_saves.hint("rebalance", "period"), ["period"]
            ),
            "sessions": namespace.upserted(
                "sessions", changes_df, [*_USER_KEY, "__first_slot"]
            ),
        }

    return start(
        saves.dropna().withColumns(bucket_columns), namespace, apply_batch, every
    )
