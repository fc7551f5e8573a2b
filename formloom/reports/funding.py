"""Funding reports for current awards by year, activity type, sponsor and unit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formloom.config import AWARD, PROPOSAL, Product
from formloom.functions.awards import (
    ACTIVITY_TYPE,
    ADMIN_UNIT,
    AMOUNT,
    COST_SHARE,
    REQUESTED_AMOUNT,
    SPONSOR,
    START,
    amount,
    answer_as,
    referenced_ids,
)
from formloom.functions.forms import get_answer
from formloom.functions.values import entries, is_present, text
from formloom.operators.documents import current
from formloom.operators.graphs import find_ancestors
from formloom.operators.ranking import top_per_group
from formloom.sources.scratch import SizedDataFrame


def funding_by_year_and_activity(documents: DataFrame) -> DataFrame:
    """Awards and amounts by tenant, start year and activity type, with subtotals.

    ``level`` is the number of those three that a row is grouped by.
    """
    awards = current(
        documents,
        start_year=F.year(answer_as(START, "date")),
        activity_type=answer_as(ACTIVITY_TYPE, "varchar"),
        shares_cost=answer_as(COST_SHARE, "boolean"),
        amount=amount(),
    )
    group_cols = ("tenant_id", "start_year", "activity_type")
    metrics = {
        "awards": F.count("*"),
        "cost_shared": F.count_if("shares_cost"),
        "total_amount": F.sum("amount"),
    }
    base_totals = awards.groupBy(*group_cols).agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    level = len(group_cols) - F.bit_count(F.grouping_id())
    return (
        base_totals.rollup(*group_cols)
        .agg(level.alias("level"), *(F.sum(name).alias(name) for name in metrics))
        .select("level", *group_cols, *metrics)
    )


def largest_sponsors(
    documents: DataFrame, sponsors: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each tenant's top sponsors by amount. An award counts in full for each sponsor."""
    totals = (
        current(documents, amount=amount(), sponsor_ids=referenced_ids(SPONSOR))
        .filter("amount IS NOT NULL")
        .withColumn("sponsor_id", F.explode("sponsor_ids"))
        .groupBy("tenant_id", "sponsor_id")
        .agg(F.count("*").alias("awards"), F.sum("amount").alias("total_amount"))
    )
    top_sponsors = top_per_group(
        totals, ["tenant_id"], [F.desc("total_amount"), "sponsor_id"], top_n
    )
    return top_sponsors.join(sponsors, "sponsor_id", "left").select(
        "tenant_id",
        "place",
        "sponsor_id",
        "sponsor_name",
        "sponsor_kind",
        "awards",
        "total_amount",
    )


def allocate_to_sponsors_and_units(documents: DataFrame) -> DataFrame:
    """Sum amounts by sponsor and unit, splitting each award evenly over its sponsor-unit pairs."""
    awards = current(
        documents,
        amount=amount(),
        sponsor_ids=referenced_ids(SPONSOR),
        unit_ids=referenced_ids(ADMIN_UNIT),
    )
    num_pairs = F.expr(
        "double(greatest(size(sponsor_ids), 1)) * greatest(size(unit_ids), 1)"
    )
    return (
        awards.filter("amount IS NOT NULL")
        .withColumn("ways", num_pairs)
        .withColumn("sponsor_id", F.explode_outer("sponsor_ids"))
        .withColumn("unit_id", F.explode_outer("unit_ids"))
        .groupBy("tenant_id", "sponsor_id", "unit_id")
        .agg(
            F.count("*").alias("awards"),
            F.expr("sum(1 / ways)").alias("award_share"),
            F.expr("sum(amount / ways)").alias("allocated_amount"),
        )
    )


def _aggregate_projects(
    documents: DataFrame, product: Product, element_id: str, output_col: str
) -> DataFrame:
    """Aggregate each project's documents into a struct of earliest create date and total amount."""
    return (
        current(documents, product, money=answer_as(element_id, "number"))
        .filter("project_id IS NOT NULL")
        .groupBy("tenant_id", "project_id")
        .agg(
            F.struct(
                F.min("create_date").alias("at"), F.sum("money").alias("money")
            ).alias(output_col)
        )
    )


def proposal_conversion(proposals: DataFrame, awards: DataFrame) -> DataFrame:
    """Report proposed and awarded projects, amounts and mean days to award by tenant and year.

    Each product is pre-aggregated to one row per project before the join.
    """
    return (
        _aggregate_projects(proposals, PROPOSAL, REQUESTED_AMOUNT, "proposed")
        .join(
            _aggregate_projects(awards, AWARD, AMOUNT, "granted"),
            ["tenant_id", "project_id"],
            "left",
        )
        .groupBy("tenant_id", F.year("proposed.at").alias("year"))
        .agg(
            F.count("*").alias("projects"),
            F.count("granted").alias("won"),
            F.sum("proposed.money").alias("requested"),
            F.sum("granted.money").alias("awarded"),
            F.avg(F.datediff("granted.at", "proposed.at")).alias("mean_days"),
        )
    )


def broken_lookups(
    documents: DataFrame, sponsors: DataFrame, units: DataFrame
) -> DataFrame:
    """Find sponsor and unit references whose id is missing, unknown or owned by another tenant."""

    def extract_ids(element_id: str) -> Column:
        items = F.filter(entries(get_answer(element_id)), is_present)
        return F.transform(
            items, lambda item: text(F.try_variant_get(item, "$.id", "variant"))
        )

    lookups = F.create_map(
        F.lit(SPONSOR), extract_ids(SPONSOR), F.lit(ADMIN_UNIT), extract_ids(ADMIN_UNIT)
    )
    reference_records = (
        sponsors.select(F.lit(SPONSOR), "sponsor_id", F.lit(None).cast("string"))
        .union(units.select(F.lit(ADMIN_UNIT), "unit_id", "tenant_id"))
        .toDF("form_id", "reference", "owner")
        .withColumn("exists", F.lit(True))
    )
    problem = (
        F.when(F.isnull("reference"), "no_reference")
        .when(F.isnull("exists"), "unknown")
        .when(F.col("owner") != F.col("tenant_id"), "other_tenant")
    )
    group_cols = ("tenant_id", "award_id", "form_id", "reference")
    return (
        current(documents, lookups=lookups)
        .select("*", F.explode("lookups").alias("form_id", "ids"))
        .withColumn("reference", F.explode("ids"))
        .groupBy(*group_cols)
        .agg(F.count("*").alias("item_count"))
        .join(reference_records, ["form_id", "reference"], "left")
        .select(*group_cols, problem.alias("problem"), "item_count")
        .filter("problem IS NOT NULL")
    )


def funding_by_unit(documents: DataFrame, units: DataFrame) -> DataFrame:
    """Return each unit's direct award count, plus award counts and amounts for its whole subtree.

    An award that belongs to several units counts once per common ancestor. Awards are
    pre-aggregated by their set of units, so only those totals are rolled up the hierarchy.
    """
    unit_key = ["tenant_id", "unit_id"]
    parents = units.selectExpr(
        "tenant_id", "unit_id AS parent_unit_id", "unit_id AS parent"
    )
    hierarchy = units.join(parents, ["tenant_id", "parent_unit_id"], "left")
    ancestors = find_ancestors(hierarchy.selectExpr("unit_id AS node", "parent"))
    lineages = SizedDataFrame(
        units.select(*unit_key).join(ancestors.toDF("unit_id", "lineage"), "unit_id")
    )

    unit_set_totals = (
        current(
            documents,
            amount=amount(),
            unit_ids=F.sort_array(referenced_ids(ADMIN_UNIT)),
        )
        .groupBy("tenant_id", "unit_ids")
        .agg(F.count("*").alias("awards"), F.sum("amount").alias("amount"))
    )
    ancestor_funding = (
        unit_set_totals.withColumn("unit_id", F.explode("unit_ids"))
        .join(lineages.side(), unit_key)
        .withColumn("above", F.explode("lineage"))
        .groupBy("tenant_id", "unit_ids", "awards", "amount", "above")
        .agg(F.bool_or(F.col("above") == F.col("unit_id")).alias("own"))
    )
    unit_coverage = lineages.rows.selectExpr(
        "tenant_id", "explode(lineage) AS above", "true AS covers"
    )
    return (
        unit_coverage.unionByName(ancestor_funding, allowMissingColumns=True)
        .groupBy(F.col("above").alias("unit_id"), "tenant_id")
        .agg(
            F.count("covers").alias("units_covered"),
            F.expr("sum(if(own, awards, 0))").alias("own_awards"),
            F.expr("sum(coalesce(awards, 0))").alias("total_awards"),
            F.sum("amount").alias("total_amount"),
        )
    )
