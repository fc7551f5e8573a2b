"""Assert error bounds for jobs that return approximate results."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, datetime
from statistics import fmean

from tests.plain.fields import non_null_cells
from tests.plain.terms import Build, compact, group_by, id_of, drop_nulls, sqlize

TRAINING_CUTOFF = datetime(2024, 1, 1)


def _is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (estimate == 0) == (
        exact == 0
    )


def approx_field_cardinality(tables, rows):
    answers = defaultdict(list)
    for d in tables.awards.documents:
        for _, element in d.elements:
            answers[d.sqlized_tenant, sqlize(id_of(element))] += drop_nulls(
                [compact(element.get("answer"))]
            )
    assert sorted(row[:2] for row in rows) == sorted(answers)
    for tenant, name, count, approx_distinct in rows:
        assert count == len(answers[tenant, name])
        assert _is_close(approx_distinct, len(set(answers[tenant, name])))


def approx_number_quantiles(tables, rows):
    fields = (field for field in tables.awards.fields if field.column_type == "number")
    values_by_field = {
        (f.schema, f.name): sorted(cells)
        for f in fields
        if (cells := non_null_cells(tables.awards, f))
    }
    assert sorted(row[:2] for row in rows) == sorted(values_by_field)
    for schema, name, count, min_value, max_value, *estimates in rows:
        values = values_by_field[schema, name]
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.01 * count + 1 for rank in ranks
            )


def approx_edited_awards(tables, rows):
    ids_by_period = defaultdict(list)
    for d in tables.awards.documents:
        for grain, months in (("month", 1), ("quarter", 3), ("year", 12)):
            start = date(d.saved.year, (d.saved.month - 1) // months * months + 1, 1)
            ids_by_period[d.tenant, grain, start].append(d.id)
    assert sorted(row[:3] for row in rows) == sorted(ids_by_period)
    for row in rows:
        assert row[3] == len(ids_by_period[row[:3]])
        assert _is_close(row[4], len(set(ids_by_period[row[:3]])))


def predict_proposal_funding(tables, rows):
    """Validate predictions and return ROC AUC, or None if there are too few rows to measure it."""
    labels = {"funded": 1, "declined": 0}
    by_train_flag = group_by(
        tables.proposals.current,
        lambda d: bool(
            d.created and d.created < TRAINING_CUTOFF and d.status in labels
        ),
    )
    assert sorted(row[:3] for row in rows) == sorted(
        (d.id, d.tenant, labels.get(d.status)) for d in by_train_flag[False]
    )
    assert all(0 <= row[3] <= 1 for row in rows)
    pos_scores, neg_scores = (
        [row[3] for row in rows if row[2] == label] for label in (1, 0)
    )
    if len(by_train_flag[True]) < 1000 or len(pos_scores + neg_scores) < 300:
        return None
    auc = fmean(
        (pos > neg) + (pos == neg) / 2 for pos in pos_scores for neg in neg_scores
    )
    assert auc >= 0.68
    assert (
        abs(
            fmean(pos_scores + neg_scores)
            - len(pos_scores) / len(pos_scores + neg_scores)
        )
        <= 0.08
    )
    return auc


def estimate_award_amounts(tables, rows):
    """Validate estimates and return their log-scale RMSE relative to a constant baseline.

    Return None if there are too few rows to measure it.
    """
    by_train_flag = group_by(
        tables.awards.current,
        lambda d: bool(
            d.created and d.created < TRAINING_CUTOFF and (d.amount or 0) > 0
        ),
    )
    assert sorted(row[:3] for row in rows) == sorted(
        (d.id, d.tenant, d.amount) for d in by_train_flag[False]
    )
    assert all(
        0 < row[3] < math.inf if by_train_flag[True] else row[3] is None for row in rows
    )
    log_pairs = [
        (math.log(amount), math.log(pred or 1))
        for *_, amount, pred in rows
        if (amount or 0) > 0
    ]
    if len(by_train_flag[True]) < 300 or len(log_pairs) < 100:
        return None
    baseline = fmean(math.log(d.amount) for d in by_train_flag[True])
    mse = fmean((actual - pred) ** 2 for actual, pred in log_pairs)
    relative_rmse = math.sqrt(
        mse / fmean((actual - baseline) ** 2 for actual, _ in log_pairs)
    )
    assert relative_rmse <= 0.75
    return relative_rmse


def match_migrated_fields(tables, rows):
    match_fields_across_tenants(
        tables, rows, Build(tables["migrated_award_versions"]).fields
    )


def match_fields_across_tenants(tables, rows, extra_fields=()):
    fields = *tables.awards.fields, *extra_fields
    assert sorted(row[:2] for row in rows) == sorted((f.schema, f.name) for f in fields)
    for group_id, members in group_by(rows, lambda row: row[5]).items():
        assert group_id == min(f"{row[0]}.{row[1]}" for row in members)
        assert {row[7:] for row in members} == {
            (len(members), len({row[0] for row in members}))
        }
        assert len({(row[4], row[6]) for row in members}) == 1
