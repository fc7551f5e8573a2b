"""Reports on relationships between awards and people: renewals, teams and effort commitments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formloom.functions.awards import (
    ACTIVE,
    END,
    RESEARCH_TEAM,
    START,
    answer_as,
    referenced_ids,
)
from formloom.functions.casts import cast_variant
from formloom.functions.forms import get_answer
from formloom.functions.values import records
from formloom.operators.documents import current
from formloom.operators.graphs import connected_components, find_roots
from formloom.operators.ranking import top_per_group
from formloom.sources.scratch import as_lookup, checkpoint


def renewal_families(documents: DataFrame) -> DataFrame:
    """Return each award's predecessor, the root of its renewal chain and its renewal family's size.

    The predecessor is another award of the same tenant whose number matches the award's legacy
    number. Chains that lead into a cycle have no root.
    """
    awards = checkpoint(
        current(documents).select(
            "tenant_id", "award_id", "award_number", "award_legacy_number"
        )
    )
    # Keep the two lowest ids per award number; the second is used if the first is a self-match.
    numbered_awards = awards.filter("award_number IS NOT NULL")
    predecessor_candidates = (
        top_per_group(numbered_awards, ["tenant_id", "award_number"], ["award_id"], 2)
        .groupBy("tenant_id", F.col("award_number").alias("award_legacy_number"))
        .agg(F.collect_list("award_id").alias("bearers"))
    )
    predecessors = checkpoint(
        awards.filter("award_legacy_number IS NOT NULL")
        .join(as_lookup(predecessor_candidates), ["tenant_id", "award_legacy_number"])
        .selectExpr(
            "award_id", "array_min(array_remove(bearers, award_id)) AS predecessor_id"
        )
        .filter("predecessor_id IS NOT NULL")
    )
    roots = find_roots(predecessors.toDF("node", "parent")).toDF(
        "award_id", "root", "steps"
    )
    descendant_counts = roots.groupBy(F.col("root").alias("family")).count()
    # Awards in a cycle use their own id as the join key, to avoid partition skew from NULL keys.
    return (
        awards.join(predecessors, "award_id", "left")
        .join(roots, "award_id", "left")
        .withColumn("family", F.coalesce("root", "award_id"))
        .join(as_lookup(descendant_counts), "family", "left")
        .withColumn("rooted", F.expr("predecessor_id IS NULL OR root IS NOT NULL"))
        .selectExpr(
            "tenant_id",
            "award_id",
            "predecessor_id",
            "if(rooted, family, NULL) AS root_id",
            "if(rooted, int(coalesce(steps, 0)), NULL) AS generation",
            "if(rooted, coalesce(count, 0) + 1, NULL) AS family_size",
        )
    )


def research_groups(documents: DataFrame) -> DataFrame:
    """Group each tenant's researchers into connected components based on shared award teams.

    Each member is linked only to the team's lowest member id, which yields the same components as
    linking all pairs.
    """
    members = checkpoint(
        current(documents, team=referenced_ids(RESEARCH_TEAM))
        .selectExpr("tenant_id", "team", "array_min(team) AS least")
        .select("tenant_id", "least", F.explode("team").alias("person_id"))
        .groupBy("tenant_id", "person_id", "least")
        .count()
    )
    edges = members.selectExpr(
        "struct(tenant_id, person_id) AS a",
        "struct(tenant_id, least AS person_id) AS b",
    )
    components = connected_components(edges).selectExpr(
        "node.*", "component.person_id AS label"
    )
    people = checkpoint(
        members.groupBy("tenant_id", "person_id")
        .agg(F.sum("count").alias("awards"))
        .join(components, ["tenant_id", "person_id"], "left")
        .withColumn("label", F.coalesce("label", "person_id"))
    )
    groups = people.groupBy("tenant_id", "label").agg(
        F.min("person_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return people.join(as_lookup(groups), ["tenant_id", "label"]).drop("label")


def overcommitted_people(documents: DataFrame, limit: int = 100) -> DataFrame:
    """Find people whose total effort on overlapping active awards ever exceeds ``limit`` percent.

    Each commitment emits a positive delta on its first day and a negative one after its last.
    Deltas are summed per person and day, so the running total has at most one row per calendar day.
    """
    awards = current(
        documents,
        first_day=F.unix_date(answer_as(START, "date")),
        last_day=F.unix_date(answer_as(END, "date")),
        team=records(get_answer(RESEARCH_TEAM), "id:string,effort:variant"),
    ).filter(
        (F.col("status_key") == ACTIVE) & (F.col("first_day") <= F.col("last_day"))
    )
    person_key = ("tenant_id", "person_id")
    effort_deltas = (
        awards.select("*", F.inline("team").alias("person_id", "effort"))
        .groupBy(*person_key, "award_id", "first_day", "last_day")
        .agg(F.max(cast_variant(F.col("effort"), "number")).alias("effort"))
        .filter("person_id IS NOT NULL AND effort > 0")
        .selectExpr(
            *person_key,
            "stack(2, first_day, effort, last_day + 1, -effort) AS (day, change)",
        )
        .groupBy(*person_key, "day")
        .agg(F.sum("change").alias("change"))
    )
    day_window = Window.partitionBy(*person_key).orderBy("day")
    return (
        effort_deltas.withColumns(
            {
                "load": F.sum("change").over(day_window),
                "days": F.lead("day").over(day_window) - F.col("day"),
            }
        )
        .filter(F.col("load") > limit)
        .groupBy(*person_key)
        .agg(
            F.max("load").alias("peak_effort"),
            F.date_from_unix_date(F.expr("max_by(day, struct(load, -day))")).alias(
                "peak_date"
            ),
            F.sum("days").alias("days_over"),
        )
    )
