"""Tests for model quality on held-out data and for semantic field matching."""

from itertools import combinations

import pytest

from formloom import Model, parse_documents
from formloom.jobs import fields
from formloom.reports.matching import match_fields
from tests.plain.terms import group_by, sqlize
from tests.samples import make_award, make_deliveries, make_element


def get_multi_member_groups(matches_df):
    groups = group_by(matches_df.collect(), lambda row: row.group_id).values()
    return sorted(
        sorted(row.sqlized_id for row in rows) for rows in groups if len(rows) > 1
    )


def test_reworded_labels_match_if_long_pick_lists_overlap(raw):
    codes = [f"{a}{b}land" for a in "bcdfghjk" for b in "aeiouy"]
    forms = {
        "a": [
            ("country", "Country", codes[:40]),
            ("origin", "Country of the partner", codes),
        ],
        "b": [
            ("ctry", "3. Country of the project", codes[10:]),
            ("site", "Field site", codes),
        ],
        "c": [("music", "Country music", ["Yodel", "Banjo"])],
    }
    payloads = [
        make_award(
            tenant,
            f"{tenant}{i}",
            1,
            *(
                make_element(name, answers[i % len(answers)], columnHeader=label)
                for name, label, answers in form
            ),
        )
        for tenant, form in forms.items()
        for i in range(len(codes))
    ]
    matches_df = match_fields(Model(parse_documents(raw(make_deliveries(*payloads)))))
    assert get_multi_member_groups(matches_df) == [["country", "ctry"]]


# Ground truth: groups of element IDs in the provided dataset that are known synonyms.
SYNONYMS = [
    "total-amount|award total|obligated_amt|funds granted",
    "start|begin_dt|project start|effective from",
    "end date|expiry_dt|project end|effective until",
    "Sponsor|funder|funding agency|grantor_ref",
    "Prime sponsor|prime sponsor|originating funder|flow-through|prime_src",
    "Admin unit|home dept|managing unit|org_code",
    "research-team|personnel|investigators|project staff",
    "activity type|purpose|kind of work|act_cd",
    "abstract|summary|project description|synopsis",
    "keywords|topics|subject terms|tags",
    "cost.share|matching funds|cs_flag|own contribution",
    "instrument type|agreement kind|mechanism|vehicle",
    "terms & conditions|special conditions|award terms|tc_list",
    "reporting requirements|deliverables|required reports|rpt_list",
    "F&A rate (%)|f&a rate %|idc_pct|overhead|indirect rate",
    "income-type|Income type |billing basis|payment method|revenue kind",
]


def test_precision_and_recall_of_differently_named_pairs(spark, data_root):
    ground_truth = {
        sqlize(name): names for names in SYNONYMS for name in names.split("|")
    }
    rows = fields.match_migrated_fields(spark, str(data_root / "sf0.01")).collect()
    outcomes = [
        (
            ground_truth.get(a.sqlized_id) == ground_truth.get(b.sqlized_id),
            a.group_id == b.group_id,
        )
        for a, b in combinations(rows, 2)
        if a.sqlized_id != b.sqlized_id
        and {a.sqlized_id, b.sqlized_id} & ground_truth.keys()
    ]
    tp, fp, fn = map(outcomes.count, [(True, True), (False, True), (True, False)])
    print(f"precision {tp / (tp + fp):.3f}, recall {tp / (tp + fn):.3f}")
    assert tp / (tp + fp) >= 0.95 and tp / (tp + fn) >= 0.85
    rows_by_field = group_by(rows, lambda row: row.sqlized_id)
    assert (
        rows_by_field["terms_conditions"][0].group_id
        != rows_by_field["reporting_requirements"][0].group_id
    )


def test_fields_match_on_name_or_label_with_compatible_answers_not_codes_alone(raw):
    campuses = ["Main", "North", "Online"]
    flags = ["yes", "no", "no"]
    forms = {
        "a": [
            ("F&A rate (%)", "F&A rate", [10]),
            ("campus", "Campus", campuses),
            ("ref", "Untitled", ["X"]),
        ],
        "b": [
            ("f&a rate %", "Overhead", ["12"]),
            ("site", "Where", campuses),
            ("due", "Due", ["2024-01-01"]),
        ],
        "c": [
            ("q17", "Overheads (rev. 2)", [8]),
            ("due", "Due", [500]),
            ("other", "Untitled", ["Y"]),
        ],
        "d": [("costCenters", None, ["K1"]), ("foreign", "Foreign", flags)],
        "e": [("center-of-cost", None, ["K2"]), ("audited", "Audited", flags)],
    }
    forms |= {
        name: [(name, name, ["Low", "High"])] for name in ("risk", "priority", "impact")
    }
    payloads = [
        make_award(
            tenant,
            f"{tenant}{i}",
            1,
            *(
                make_element(name, answers[i % len(answers)], columnHeader=label)
                for name, label, answers in form
            ),
        )
        for tenant, form in forms.items()
        for i in range(9)
    ]
    assert get_multi_member_groups(
        match_fields(Model(parse_documents(raw(make_deliveries(*payloads)))))
    ) == [
        ["F_A_rate_", "f_a_rate_", "q17"],
        ["center_of_cost", "costCenters"],
    ]
