"""Streaming award tables: current state, totals by sponsor, and proposal-to-award matches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from formloom.config import AWARD, PROPOSAL
from formloom.functions.awards import ACTIVE, SPONSOR, amount, referenced_ids
from formloom.functions.times import SECONDS_PER_DAY, epoch_seconds, seconds_between
from formloom.operators.documents import RANK_COLUMNS, current, parse_documents
from formloom.plans.incremental import find_rows_to_upsert
from formloom.plans.parallel import run_in_parallel
from formloom.sources.scratch import checkpoint
from formloom.sources.warehouse import Namespace, Table
from formloom.streaming.runner import deduplicate_stream, start


def track_current_awards(
    feed: DataFrame, namespace: Namespace, every: str | None = None
) -> StreamingQuery:
    """Upsert each award's top-ranked document into ``current_awards``, regardless of arrival order."""
    state = F.struct(
        *RANK_COLUMNS, "tenant_id", "version", "status_key", amount().alias("amount")
    )
    output_columns = (
        "load_id",
        "tenant_id",
        "version",
        "status_key",
        "update_date",
        "amount",
    )
    current_awards_df = (
        parse_documents(feed)
        .select("award_id", state.alias("state"))
        .groupBy("award_id")
        .agg(F.max("state").alias("state"))
        .select("award_id", *(f"state.{name}" for name in output_columns))
    )

    def process_batch(updates_df: DataFrame, _: int) -> dict[str, Table]:
        return {
            "current_awards": namespace.upserted(
                "current_awards", updates_df, ["award_id"]
            )
        }

    return start(current_awards_df, namespace, process_batch, every, "update")


def _signed_totals(contributions_df: DataFrame, sign: int) -> DataFrame:
    return contributions_df.selectExpr(
        "tenant_id",
        "explode(sponsor_ids) AS sponsor_id",
        f"{sign}L AS awards",
        f"{sign} * amount AS total_amount",
        f"if(amount IS NULL, 0L, {sign}L) AS __amounts",
    )


def total_by_sponsor(
    feed: DataFrame,
    sponsors_df: DataFrame,
    namespace: Namespace,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``sponsor_totals``: the count and total amount of each sponsor's active awards.

    Each award's contribution is also stored. When a newer version arrives, the old contribution is
    retracted and the new one added, so totals are updated incrementally rather than recomputed.
    """
    contribution_columns = ("tenant_id", "sponsor_ids", "amount")
    contributions_df = parse_documents(feed).select(
        "award_id",
        *RANK_COLUMNS,
        "tenant_id",
        F.when(F.col("status_key") == ACTIVE, referenced_ids(SPONSOR)).alias(
            "sponsor_ids"
        ),
        amount().alias("amount"),
    )

    def process_batch(batch_df: DataFrame, _: int) -> dict[str, Table]:
        upserts_df = checkpoint(
            find_rows_to_upsert(
                current(batch_df),
                namespace,
                "contributions",
                AWARD,
                *contribution_columns,
            )
        )
        deltas_df = _signed_totals(upserts_df, 1).union(
            _signed_totals(upserts_df.select("replaces.*"), -1)
        )
        totals_df = (
            deltas_df.union(
                namespace.read_or_empty("sponsor_totals", like=deltas_df).select(
                    deltas_df.columns
                )
            )
            .groupBy("tenant_id", "sponsor_id")
            .agg(*(F.sum(name).alias(name) for name in deltas_df.columns[2:]))
            .filter("awards > 0")
            .withColumn("total_amount", F.expr("if(__amounts > 0, total_amount, NULL)"))
            .join(sponsors_df, "sponsor_id", "left")
            .select("tenant_id", "sponsor_id", "sponsor_kind", *deltas_df.columns[2:])
        )
        writes = {
            "contributions": partial(
                namespace.upserted,
                "contributions",
                upserts_df.drop("replaces"),
                ["award_id"],
            ),
            "sponsor_totals": partial(namespace.written, "sponsor_totals", totals_df),
        }
        return dict(
            zip(
                writes,
                run_in_parallel(batch_df.sparkSession, writes.values()),
                strict=True,
            )
        )

    return start(contributions_df, namespace, process_batch, every)


def match_decisions_to_awards(
    proposal_feed: DataFrame,
    award_feed: DataFrame,
    namespace: Namespace,
    every: str | None = None,
    days: int = 90,
    salts: int = 8,
) -> StreamingQuery:
    """Append to ``matches`` each award set up within ``days`` after a decision to fund its project.

    Either side of the stream-stream join may arrive first. Event time is bucketed into periods of
    ``days`` days that form part of the join key, so a decision is only compared with award setups
    in the same or the next period. To mitigate skew, a project's setups are salted across ``salts``
    keys and its decisions are replicated to each. ``days`` and ``salts`` must not change between
    restarts.
    """
    project_keys = ["tenant_id", "project_id"]
    window_seconds = days * SECONDS_PER_DAY

    def extract_events(
        documents_df: DataFrame, id_col: str, time_col: str
    ) -> DataFrame:
        events_df = documents_df.select(
            *project_keys, id_col, F.col("update_date").alias(time_col)
        ).dropna()
        period = F.floor(epoch_seconds(F.col(time_col)) / window_seconds).cast("long")
        return deduplicate_stream(events_df, events_df.columns).withColumn(
            "period", period
        )

    funded_df = parse_documents(proposal_feed, PROPOSAL).filter("status_key = 'funded'")
    first_versions_df = parse_documents(award_feed, AWARD).filter("version = '0'")
    salt = F.pmod(F.hash("award_id"), F.lit(salts))
    setups_df = extract_events(first_versions_df, "award_id", "set_up_at").withColumn(
        "salt", salt
    )
    matches_df = (
        extract_events(funded_df, "proposal_id", "decided_at")
        .withColumn("period", F.expr("explode(array(period, period + 1))"))
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        .join(setups_df, [*project_keys, "period", "salt"])
        .filter(
            seconds_between(F.col("decided_at"), F.col("set_up_at")).between(
                0, window_seconds
            )
        )
        .select(*project_keys, "proposal_id", "award_id", "decided_at", "set_up_at")
    )

    def process_batch(batch_df: DataFrame, _: int) -> dict[str, Table]:
        return {"matches": namespace.appended("matches", batch_df)}

    return start(matches_df, namespace, process_batch, every)
