"""Parse raw JSON deliveries into versioned documents and select the current version of each.

:func:`parse_deliveries` defines every column that any job reads from a document. Spark prunes
unused columns, so each job extracts and shuffles only what it needs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formloom.config import AWARD, HeaderColumn, Product
from formloom.functions.casts import TEXT_PARSERS
from formloom.functions.forms import ANSWER_MEMBERS, answer_map, form_entries
from formloom.functions.helpers import sqlize_tenant_id
from formloom.functions.keys import surrogate_key
from formloom.functions.values import compact_json, is_present, json_order_key, text
from formloom.operators.ranking import first_per_group

ACCEPTED = "ok"

# Sort keys for documents with the same id, most significant first. NULL ranks lowest.
RANK_COLUMNS = ("version_key", "update_date", "load_id")

# Sorts after every order key, so a document without a version ranks highest.
_MISSING_VERSION = "~"

# Spark's parser supports 1,000 levels of nesting, and wrapping raw in an array uses one.
MAX_DEPTH = 999


def member(name: str, data_type: str = "variant") -> Column:
    """Extract a top-level JSON member, or NULL if it is missing or cannot be cast."""
    return F.try_variant_get("body", f"$[0]['{name}']", data_type)


def top_level_members() -> Column:
    """Return the top-level members of a parsed delivery as a map from name to value."""
    return F.try_variant_get("body", "$[0]", "map<string,variant>")


def form(product: Product, members: str) -> Column:
    """Extract the given members from each form entry of a parsed delivery."""
    return form_entries(F.col("body"), f"$[0]['{product.form_member}']", members)


def _header_value(column: HeaderColumn) -> Column:
    if column.type == "variant":
        return F.when(is_present(member(column.member)), member(column.member))
    text_value = text(member(column.member))
    return (
        surrogate_key(text_value)
        if column.hashed
        else TEXT_PARSERS[column.type](text_value)
    )


@cache
def _parse_body() -> Column:
    # Spark's parser ignores trailing content after the first value. Parse [<raw>,<checksum>] to
    # detect it: the checksum is the second element only if raw is exactly one JSON value.
    wrapped = F.concat(
        F.lit("["), "raw", F.lit(","), F.xxhash64("raw").cast("string"), F.lit("]")
    )
    # Use a generator so predicate pushdown does not duplicate the parse in every filter.
    return F.explode(F.array(F.try_parse_json(wrapped)))


def _validation_status(product: Product) -> Column:
    well_formed = F.try_variant_get("body", "$[1]", "bigint").eqNullSafe(
        F.xxhash64("raw")
    )
    has_tenant = member(product.tenant_member, "string") != ""
    has_id = member(product.id_member, "string") != ""
    first_char = F.regexp_substr("raw", F.lit(r"[^ \t\r\n]"))
    return (
        F.when(well_formed & has_tenant & has_id, ACCEPTED)
        .when(first_char.isNull(), "empty")
        .when(~well_formed, "bad_json")
        .when(first_char != "{", "not_object")
        .when(has_tenant, f"no_{product.name}")
        .otherwise("no_tenant")
    )


def _has_elements(product: Product) -> Column:
    # The first entry almost always has an id, so short-circuit to avoid reading the whole form.
    first_id = F.try_variant_get(
        "body", f"$[0]['{product.form_member}'][0].id", "string"
    )
    return first_id.isNotNull() | (
        F.size(F.array_compact(form(product, "id:string")["id"])) > 0
    )


@cache
def _extraction_steps(product: Product) -> tuple[dict[str, Column], ...]:
    extracted = {
        "verdict": _validation_status(product),
        "create_user": text(member("createdUser")),
        "update_user": text(member("updatedUser")),
        **{column.name: _header_value(column) for column in product.common_columns},
        "version": compact_json(member(product.version_member)),
        "entries": form(product, ANSWER_MEMBERS),
        "has_elements": _has_elements(product),
    }
    derived = {
        "version_key": F.coalesce(
            json_order_key(F.col("version")), F.lit(_MISSING_VERSION)
        ),
        "sqlized_tenant_id": sqlize_tenant_id("tenant_id"),
        "saved_at": F.coalesce("update_date", "loaded_at"),
        "element_ids": F.array_compact("entries.id"),
        "answers": answer_map(F.col("entries")),
    }
    return extracted, derived


def extract_columns(df: DataFrame, product: Product = AWARD) -> DataFrame:
    """Add any missing :func:`parse_deliveries` columns to a DataFrame that has a ``body``."""
    existing_cols = set(df.columns)
    for step in _extraction_steps(product):
        df = df.withColumns(
            {name: step[name] for name in step if name not in existing_cols}
        )
    return df


def parse_deliveries(raw_df: DataFrame, product: Product = AWARD) -> DataFrame:
    """Parse each row of a batch or stream of deliveries once, adding these columns:

    * ``verdict``: ``ok``, or the reason the delivery failed validation
    * the product's common columns, ``create_user``, ``update_user`` and ``sqlized_tenant_id``
    * ``version``, as compact JSON, and its sort key ``version_key``
    * ``saved_at``: the update date, falling back to the load time if it cannot be parsed
    * ``entries``, ``element_ids``, ``has_elements`` and the ``answers`` map, from the form
    * ``body``: the parsed JSON, for reading other values with :func:`member` and :func:`form`
    """
    return extract_columns(
        raw_df.drop(*chain(*_extraction_steps(product))).withColumn(
            "body", _parse_body()
        ),
        product,
    )


def rejection_reason() -> Column:
    """Return a rejected delivery's ``verdict``, or ``too_deep`` if it exceeds the nesting limit."""

    def update_depth(depth: Column, bracket: Column) -> Column:
        delta = F.when(bracket.isin("[", "{"), 1).otherwise(-1)
        return F.when(depth > MAX_DEPTH, depth).otherwise(depth + delta)

    brackets = F.regexp_replace("raw", r'(?s)"(?:[^"\\]++|\\.)*+"?|[^\[\]{}"]++', "")
    too_deep = F.aggregate(F.split(brackets, ""), F.lit(0), update_depth) > MAX_DEPTH
    status = F.col("verdict")
    return F.when((status == "bad_json") & too_deep, "too_deep").otherwise(status)


def is_accepted() -> Column:
    return F.col("verdict") == ACCEPTED


def parse_documents(raw_df: DataFrame, product: Product = AWARD) -> DataFrame:
    """Parse deliveries and keep the valid documents. Duplicates are not removed."""
    return parse_deliveries(raw_df, product).filter(is_accepted())


def deduplicate_deliveries(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``load_id`` and the given columns, dropping duplicate deliveries.

    Projecting first keeps the JSON out of the shuffle.
    """
    return documents.select("load_id", *columns).distinct()


def latest_per_group(
    documents: DataFrame, group_cols: Sequence[Column | str]
) -> DataFrame:
    """Return the latest document in each group by version, then update date, then load id."""
    return first_per_group(
        documents, group_cols, [F.desc(name) for name in RANK_COLUMNS]
    )


def current(
    documents: DataFrame, product: Product = AWARD, **columns: Column
) -> DataFrame:
    """Return the current document for each id, computing extra ``columns`` before the shuffle."""
    return latest_per_group(documents.withColumns(columns), product.identity)


def current_full_documents(documents: DataFrame, product: Product = AWARD) -> DataFrame:
    """Like :func:`current`, but optimized for jobs that read most of a document.

    Such jobs would shuffle almost the whole document anyway. Shuffling the parsed JSON and
    extracting columns from only the current versions saves up to a third of the CPU time.
    """
    latest = current(documents, product).select(
        *product.identity, *RANK_COLUMNS, "sender", "loaded_at", "raw", "body"
    )
    return extract_columns(latest, product)


def rank() -> Column:
    """Return a document's rank columns as a single sortable struct."""
    return F.struct(*RANK_COLUMNS)
