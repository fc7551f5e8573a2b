"""Reference implementations of the change history and point-in-time jobs."""

from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal
from itertools import groupby, pairwise
from statistics import median

from tests.plain.documents import get_admins
from tests.plain.terms import compact, group_by, truncate_to_month, total


def _steps(tables):
    return [pair for versions in tables.awards.versions for pair in pairwise(versions)]


def added_items(tables):
    for old, new in _steps(tables):
        diffs = []
        for before, after in ((old.ids, new.ids), (get_admins(old), get_admins(new))):
            diffs += [
                [x for x in after if x not in before],
                [x for x in before if x not in after],
            ]
        if any(diffs):
            yield new.id, new.load_id, old.load_id, *map(compact, diffs)


def answer_change_log(tables):
    for old, new in _steps(tables):
        for element_id in {*old.ids, *new.ids}:
            before = compact(old.read(element_id))
            after = compact(new.read(element_id))
            if before != after:
                change_type = (
                    "set"
                    if before is None
                    else "cleared" if after is None else "changed"
                )
                yield (
                    new.id,
                    new.load_id,
                    new.saved,
                    new["updatedUser"],
                    element_id,
                    before,
                    after,
                    change_type,
                )


def award_change_feed(tables):
    old, new = (
        {
            (d.schema, d.id): d.common
            | {f.name: d.shown(f) for f in build.layouts[d.schema]}
            for d in build.modelled
        }
        for build in (tables.early, tables.awards)
    )
    for key in old | new:
        if key not in old or key not in new:
            yield *key, "insert" if key in new else "delete", None
        elif changed := [
            c for c in old[key] | new[key] if old[key].get(c) != new[key].get(c)
        ]:
            yield *key, "update", ",".join(sorted(changed))


def awards_as_of(tables):
    cutoff = datetime(2024, 1, 1)
    for award_id, history in tables.awards.by_id.items():
        if saved := [d for d in history if d.saved < cutoff]:
            loaded = [
                (d.load_id, d.status, d.amount) for d in saved if d.loaded_at < cutoff
            ]
            d, as_reported = saved[-1], loaded[-1] if loaded else (None, None, None)
            restated = not loaded or as_reported[1:] != (d.status, d.amount)
            yield award_id, d.load_id, d.tenant, d.status, d.amount, *as_reported, restated


def month_end_portfolio(tables):
    for month in (
        date(year, number, 1) for year in (2022, 2023, 2024) for number in range(1, 13)
    ):
        histories = (
            [d for d in docs if truncate_to_month(d.saved) <= month]
            for docs in tables.awards.by_id.values()
        )
        for key, group in group_by(
            (history[-1] for history in histories if history),
            lambda d: (d.tenant, d.status),
        ).items():
            yield month, *key, len(group), total(d.amount for d in group)


def status_transitions(tables):
    transitions = defaultdict(list)
    for versions in tables.awards.versions:
        runs = groupby(
            (d for d in versions if d.status is not None), lambda d: d.status
        )
        for old, new in pairwise([next(run) for _, run in runs]):
            days = max((new.saved - old.saved).total_seconds(), 0) / 86400
            transitions[new.tenant, old.status, new.status].append((new.id, days))
    for key, group in transitions.items():
        award_ids, days = zip(*group, strict=True)
        yield *key, len(group), len(set(award_ids)), median(days), max(days)


def version_sequence_audit(tables):
    def has_valid_version(d):
        return (
            isinstance(d.version, Decimal)
            and 0 <= d.version <= 10**15
            and d.version % 1 == 0
        )

    for award_id, documents in tables.awards.by_id.items():
        versioned = list(filter(has_valid_version, documents))
        by_version = group_by(versioned, lambda d: int(d.version))
        yield (
            award_id,
            len(documents),
            len(documents) - len(versioned),
            len(documents) - len({d.raw for d in documents}),
            max(by_version, default=None),
            (
                max(by_version) - min(by_version) + 1 - len(by_version)
                if by_version
                else 0
            ),
            sum(len({d.raw for d in group}) > 1 for group in by_version.values()),
            sum(
                any(
                    e.version > d.version and e.loaded_at < d.loaded_at
                    for e in versioned
                )
                for d in versioned
            ),
        )


def documents_by_tenant_status(tables):
    changes = sorted(
        tables["tenant_history"], key=lambda row: (row["changed_at"], row["change_id"])
    )

    def get_group_key(d):
        history = [
            c
            for c in changes
            if c["tenant_id"] == d.tenant and c["changed_at"] <= d.saved
        ]
        effective_state = (
            (history[-1]["status"], history[-1]["tier"]) if history else (None, None)
        )
        return d.tenant, truncate_to_month(d.saved), bool(history), *effective_state

    for key, group in group_by(tables.awards.documents, get_group_key).items():
        yield *key, len(group), len({d.id for d in group})
