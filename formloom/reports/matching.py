"""Schema matching: find equivalent fields across tenants, even when their names differ.

First, fields with the same normalized id or label and the same answer shape are clustered into a
*family*. A family is then merged into a larger one if most of the words of one occur in the other,
their answers overlap, and no tenant uses both, since a form does not repeat a question. Answer
overlap alone is not a match, because unrelated fields often share a pick list.

Blocking avoids an all-pairs comparison: fields are blocked by normalized name and families by their
rarest words. Answers are compared using fixed-size theta sketches built over all answers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formloom.functions.casts import as_boolean, as_date, as_number
from formloom.functions.values import entries, is_present, json_type, text
from formloom.operators.graphs import connected_components, find_roots
from formloom.operators.model import Model
from formloom.operators.ranking import first_per_group
from formloom.sources.scratch import checkpoint

# Words that carry no information about a field's meaning.
STOP_WORDS = ("", *"a an and any at field for if is of on or the to untitled".split())

# Two families are similar if more than MIN_WORD_OVERLAP of either's words, and at least
# MIN_ANSWER_OVERLAP of the smaller set of distinct answer features, occur in the other.
MIN_WORD_OVERLAP = 0.5
MIN_ANSWER_OVERLAP = 0.3

_STEM_LENGTH = 5
_SKETCH_BITS = 10
_FIELD_KEY = ["tenant_schema", "sqlized_id"]
_BLOCKING_KEY = ["signature", "answer_shape"]


def normalize_name(name: Column) -> Column:
    """Normalize to sorted lowercase words without punctuation, plurals, numbering or parentheticals."""
    unnumbered = F.regexp_replace(
        name, r"(?i)^\s*(?:section|part|question)?\s*\d+\s*[-.:)]\s", ""
    )
    spaced = F.regexp_replace(unnumbered, r"\(.*?\)|['’]s\b|(?<=\p{Ll})(?=\p{Lu})", " ")
    singular = F.regexp_replace(
        F.lower(spaced), r"(?<=\p{L}{3})(?<!s)s(?![\p{L}\p{N}])", ""
    )
    cleaned = F.regexp_replace(singular, r"(?<=\p{L})&(?=\p{L})", "")
    words = F.array_except(F.split(cleaned, r"[^\p{L}\p{N}]+"), F.lit(list(STOP_WORDS)))
    return F.nullif(F.array_join(F.sort_array(words), " "), F.lit(""))


def _infer_shape(item_text: Column) -> Column:
    """Infer an answer item's shape from its text, which is NULL for objects and arrays."""
    return (
        F.when(F.isnull(item_text), "record")
        .when(F.isnotnull(as_number(item_text)), "number")
        .when(F.isnotnull(as_date(item_text)), "date")
        .when(F.isnotnull(as_boolean(item_text)), "boolean")
        .otherwise("text")
    )


def _extract_features(item: Column, item_text: Column, shape: Column) -> Column:
    """Extract features to compare answers across tenants: words, object keys, year or magnitude."""
    magnitude = F.length(F.abs(as_number(item_text)).cast("string"))
    return (
        F.when(
            shape == "text",
            F.regexp_extract_all(F.lower(item_text), F.lit(r"\p{L}+"), 0),
        )
        .when(
            shape == "record",
            F.map_keys(F.try_variant_get(item, "$", "map<string,variant>")),
        )
        .otherwise(
            F.array(F.concat_ws(" ", shape, magnitude, F.year(as_date(item_text))))
        )
    )


def profile_fields(model: Model) -> DataFrame:
    """Profile each field with its most common ``answer_shape`` and a feature sketch (``traits``).

    The shape is inferred from the answers, because text widgets often hold numbers or dates. Fields
    with no answers fall back to their declared type. The sketch keeps the smallest feature hashes.
    """
    item, item_text = F.col("item"), F.col("written")
    features = _extract_features(item, item_text, F.col("shape"))
    shape_stats = (
        model.answered_cells(model.fields)
        .select(*_FIELD_KEY, F.explode(entries(F.col("answer"))).alias("item"))
        .filter(is_present(item))
        .withColumn(
            "written", F.when(~json_type(item).isin("object", "array"), text(item))
        )
        .withColumn("shape", _infer_shape(item_text))
        .select("*", F.posexplode_outer(features).alias("at", "trait"))
        .groupBy(*_FIELD_KEY, "shape")
        .agg(
            F.count_if(F.zeroifnull("at") == 0).alias("uses"),
            F.theta_sketch_agg("trait", _SKETCH_BITS).alias("traits"),
        )
    )
    dominant_shapes = first_per_group(
        shape_stats, _FIELD_KEY, [F.desc("uses"), F.desc("shape")]
    )
    declared_shape = F.expr(
        "decode(column_type, 'varchar', 'text', 'variant', 'record', column_type)"
    )
    return model.fields.join(dominant_shapes, _FIELD_KEY, "left").select(
        *_FIELD_KEY,
        F.concat_ws(".", *_FIELD_KEY).alias("field"),
        F.col("comment").alias("label"),
        normalize_name(F.col("id")).alias("wording"),
        F.array_compact(
            F.array(normalize_name(F.col("id")), normalize_name(F.col("comment")))
        ).alias("names"),
        "column_type",
        F.coalesce("shape", declared_shape).alias("answer_shape"),
        "traits",
    )


def _name_match_edges(fields: DataFrame) -> DataFrame:
    """Build edges from each field to the minimum field sharing a normalized name and answer shape.

    Ambiguous labels that one tenant uses for differently named fields, like "Comment", are ignored.
    """
    signatures = fields.withColumn("signature", F.explode("names")).drop("traits")
    ambiguous = (
        signatures.groupBy(*_BLOCKING_KEY, "tenant_schema")
        .agg((F.min("wording") != F.max("wording")).alias("vague"))
        .filter("vague")
        .select(*_BLOCKING_KEY, "vague")
        .distinct()
    )
    unambiguous = checkpoint(
        signatures.join(ambiguous, _BLOCKING_KEY, "left").filter(
            "vague IS NULL OR signature = wording"
        )
    )
    representatives = unambiguous.groupBy(*_BLOCKING_KEY).agg(F.min("field").alias("b"))
    return unambiguous.join(representatives, _BLOCKING_KEY).selectExpr(
        "field AS a", "b"
    )


def _sum_map_values(counts: Column) -> Column:
    return F.aggregate(F.map_values(counts), F.lit(0.0), lambda acc, count: acc + count)


def _summarize_families(fields: DataFrame) -> DataFrame:
    """Summarize each ``family`` with its ``size``, ``traits`` sketch and stem counts (``uses``)."""
    words = F.explode(F.split(F.array_join("names", " "), " "))
    stem_counts = (
        fields.select("family", words.alias("word"))
        .filter("word != ''")
        .groupBy("family", F.left("word", F.lit(_STEM_LENGTH)).alias("stem"))
        .count()
        .groupBy("family")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("stem", "count"))).alias("uses")
        )
    )
    families = fields.groupBy("family", "answer_shape").agg(
        F.struct(F.count("*"), "family").alias("size"),
        F.theta_union_agg("traits", _SKETCH_BITS).alias("traits"),
    )
    return checkpoint(families.join(stem_counts, "family"))


def _candidate_pairs(families: DataFrame) -> DataFrame:
    """Pair ``one`` family with a larger ``other``, including all pairs with enough word overlap.

    Uses prefix filtering: a match on most of a family's words must include one from its rarer half.
    Probing with only those words keeps common words from inflating the join.
    """
    blocking_key = ["answer_shape", "stem"]
    stem_index = families.select(
        "answer_shape",
        F.explode("uses").alias("stem", "times"),
        F.struct("*").alias("asked"),
    )
    rarity_window = Window.partitionBy("asked.family").orderBy("count", "stem")
    prefix_fraction = (
        F.sum("times").over(rarity_window) - F.col("times")
    ) / _sum_map_values(F.col("asked.uses"))
    probes = (
        stem_index.join(stem_index.groupBy(*blocking_key).count(), blocking_key)
        .withColumn("rarer", prefix_fraction)
        .filter(F.col("rarer") < 1 - MIN_WORD_OVERLAP)
        .selectExpr(*blocking_key, "asked AS asking")
    )
    return (
        probes.join(stem_index, blocking_key)
        .filter("asking.family != asked.family")
        .selectExpr(
            "if(asking.size < asked.size, asking, asked) AS one",
            "if(asking.size < asked.size, asked, asking) AS other",
        )
    )


def _score_candidates(fields: DataFrame) -> DataFrame:
    """Compute a similarity ``score`` for each ``family`` and each similar, larger ``parent``."""

    def word_overlap(side: str, other_side: str) -> Column:
        counts = F.col(f"{side}.uses")
        other_counts = F.col(f"{other_side}.uses")
        shared_counts = F.map_filter(
            counts, lambda stem, _: F.map_contains_key(other_counts, stem)
        )
        return _sum_map_values(shared_counts) / _sum_map_values(counts)

    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("one.traits", "other.traits")
    )
    min_cardinality = F.least(
        *(F.theta_sketch_estimate(f"{side}.traits") for side in ("one", "other"))
    )
    word_overlaps = word_overlap("one", "other"), word_overlap("other", "one")
    answer_overlap = F.try_divide(intersection_size, min_cardinality)
    return (
        _candidate_pairs(_summarize_families(fields))
        .filter(F.greatest(*word_overlaps) > MIN_WORD_OVERLAP)
        .filter(answer_overlap >= MIN_ANSWER_OVERLAP)
        .select(
            "one.family",
            F.col("other.family").alias("parent"),
            (word_overlaps[0] + word_overlaps[1] + answer_overlap).alias("score"),
        )
        .distinct()
    )


def _select_parents(fields: DataFrame) -> DataFrame:
    """Select for each family (``node``) the top-scoring ``parent`` that shares no tenant with it.

    If families that share a tenant select the same parent, only the top-scoring one is merged.
    """
    family_tenants = fields.select("family", "tenant_schema").distinct()
    candidates = checkpoint(_score_candidates(fields))
    pair_key = ["family", "parent"]
    parent_tenants = family_tenants.withColumnRenamed("family", "parent")
    conflicts = candidates.join(family_tenants, "family").join(
        parent_tenants, ["parent", "tenant_schema"]
    )
    score_order = [F.desc("score"), "family", "parent"]
    eligible = candidates.join(conflicts, pair_key, "anti")
    best_matches = checkpoint(first_per_group(eligible, ["family"], score_order))
    tenant_matches = best_matches.join(family_tenants, "family")
    accepted = first_per_group(tenant_matches, ["parent", "tenant_schema"], score_order)
    rejected = tenant_matches.join(accepted, ["family", "tenant_schema"], "anti")
    return best_matches.join(rejected, "family", "anti").selectExpr(
        "family AS node", "parent"
    )


def match_fields(model: Model) -> DataFrame:
    """Return every field with its match group's id, most common column name and size."""
    fields = checkpoint(profile_fields(model))
    families = connected_components(_name_match_edges(fields)).toDF("field", "family")
    fields = checkpoint(
        fields.join(families, "field", "left").withColumn(
            "family", F.coalesce("family", "field")
        )
    )
    roots = find_roots(_select_parents(fields)).selectExpr("node AS family", "root")
    grouped_fields = checkpoint(
        fields.drop("traits")
        .join(roots, "family", "left")
        .withColumn("component", F.coalesce("root", "family"))
    )
    group_names = (
        grouped_fields.groupBy("component", F.lower("sqlized_id").alias("name"))
        .count()
        .groupBy("component")
        .agg(F.expr("min_by(name, struct(-count, name))").alias("group_name"))
    )
    group_stats = grouped_fields.groupBy("component").agg(
        F.min("field").alias("group_id"),
        F.count("*").alias("group_fields"),
        F.count_distinct("tenant_schema").alias("group_tenants"),
    )
    return grouped_fields.join(
        group_stats.join(group_names, "component"), "component"
    ).select(
        *_FIELD_KEY,
        "label",
        "column_type",
        "answer_shape",
        "group_id",
        "group_name",
        "group_fields",
        "group_tenants",
    )
