"""Tests for the model build: stored output, refresh and recovery.

All documents, including the malformed ones, are synthetic test data.
"""

import json
from datetime import date

import pytest

from formloom import (
    Product,
    Warehouse,
)
from tests.samples import make_award, make_element

MULTI = {"extraSettings": {"multi": True}}


def amount(value, header):
    return make_element("total-amount", value, "number", columnHeader=header)


FIRST_RUN = [
    make_award(
        "north-u",
        "A1",
        9,
        amount(100, "Amount"),
        make_element("legacy note", "old", "mystery"),
        updateDate="2024-01-01",
    ),
    make_award(
        "north-u",
        "A1",
        10,
        amount(250.5, "PI's \\ total"),
        make_element("start", "2024-03-01", "date"),
        make_element("tags", ["New York", "a,b"], columnHeader="Tags", **MULTI),
        make_element("Sponsor", "Fund 1"),
        updateDate="2024-02-01",
    ),
    make_award(
        "north-u",
        "A2",
        1,
        amount(7, "Amount"),
        make_element("tags", [], **MULTI),
        updateDate="2024-01-15",
    ),
    make_award(
        "south-u",
        "B1",
        1,
        make_element("is.open", True, "boolean"),
        make_element("unit", None, lookupType="unit"),
    ),
    make_award("empty-u", "C1", 1),
]
SECOND_RUN = [
    *FIRST_RUN,
    make_award(
        "north-u",
        "A2",
        2,
        amount(8, "Amount"),
        make_element("2nd priority", "HIGH"),
        updateDate="2024-03-01",
    ),
    make_award("north-u", "A3", 1, amount(9, "Grand total"), updateDate="2024-03-02"),
    make_award("south-u", "B1", 2),
]
NORTH = "ANALYTICS_NORTH_U"
SOUTH = "ANALYTICS_SOUTH_U"


def comment(df, column):
    return df.schema[column].metadata.get("comment")


@pytest.mark.parametrize(
    "settings", [{"name": "Bad name"}, {"name": "a", "widget_types": {"x": "float"}}]
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        Product.from_config(settings)
