"""Award and proposal form element ids shared by all tenants, and accessors used by reports."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column

from formloom.functions.casts import cast_variant
from formloom.functions.forms import get_answer
from formloom.functions.values import extract_reference_ids

AMOUNT = "total-amount"
REQUESTED_AMOUNT = "requested-amount"
START = "start"
END = "end date"
ACTIVITY_TYPE = "activity type"
COST_SHARE = "cost.share"
SPONSOR = "Sponsor"
ADMIN_UNIT = "Admin unit"
RESEARCH_TEAM = "research-team"

ACTIVE = "active"


@cache
def answer_as(element_id: str, column_type: str) -> Column:
    """Return a document's answer for ``element_id``, cast to ``column_type``."""
    return cast_variant(get_answer(element_id), column_type)


def amount() -> Column:
    """Return the award amount as a whole number, or NULL if it is missing or unparseable."""
    return answer_as(AMOUNT, "number")


def referenced_ids(element_id: str) -> Column:
    """Return the distinct record ids referenced by a document's answer for ``element_id``."""
    return extract_reference_ids(get_answer(element_id))
