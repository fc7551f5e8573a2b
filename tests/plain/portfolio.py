"""Expected rows for the funding and research team analytics jobs."""

from collections import Counter, defaultdict
from datetime import date
from itertools import product
from statistics import fmean

from tests.plain.terms import (
    group_by,
    id_of,
    items,
    drop_nulls,
    read,
    get_referenced_ids,
    text,
    total,
)


def funding_rollup(tables):
    def get_group_key(d):
        start = d.read("start", "date")
        return d.tenant, start and start.year, d.read("activity type", "varchar")

    keyed_awards = [
        (get_group_key(d)[:level], d)
        for d in tables.awards.current
        for level in range(4)
    ]
    for key, group in group_by(keyed_awards, lambda pair: pair[0]).items():
        cost_share_count = sum(
            d.read("cost.share", "boolean") is True for _, d in group
        )
        padded_key = (*key, None, None, None)[:3]
        yield len(key), *padded_key, len(group), cost_share_count, total(
            d.amount for _, d in group
        )


def fact_bridge_join(tables):
    awards_by_value = defaultdict(list)
    for d, field in tables.awards.bridge_cells:
        for value in set(map(text, items(d.cell(field)))) or [None]:
            awards_by_value[d.schema, field.name, value].append(d)
    for key, awards in awards_by_value.items():
        yield (
            *key,
            len(awards),
            sum(d.status == "active" for d in awards),
            total(d.amount for d in awards),
        )


def sponsor_totals(documents):
    amounts_by_sponsor = defaultdict(list)
    for d in documents:
        for sponsor in get_referenced_ids(d.read("Sponsor")):
            amounts_by_sponsor[d.tenant, sponsor].append(d.amount)
    return [
        (*key, len(amounts), total(amounts))
        for key, amounts in amounts_by_sponsor.items()
    ]


def top_sponsors(tables):
    sponsor_lookup = {
        row["sponsor_id"]: (row["sponsor_name"], row["sponsor_kind"])
        for row in tables["sponsors"]
    }
    totals = sponsor_totals(d for d in tables.awards.current if d.amount is not None)
    for rows in group_by(totals, lambda row: row[0]).values():
        top_rows = sorted(rows, key=lambda row: (-row[3], row[1]))[:10]
        for rank, (tenant, sponsor, *metrics) in enumerate(top_rows, start=1):
            yield tenant, rank, sponsor, *sponsor_lookup.get(
                sponsor, (None, None)
            ), *metrics


def sponsor_unit_allocation(tables):
    allocations = defaultdict(list)
    for d in tables.awards.current:
        pairs = list(
            product(
                *(
                    get_referenced_ids(d.read(name)) or [None]
                    for name in ("Sponsor", "Admin unit")
                )
            )
        )
        for pair in pairs if d.amount is not None else []:
            allocations[d.tenant, *pair].append((1 / len(pairs), d.amount / len(pairs)))
    return [
        (*key, len(shares), *map(sum, zip(*shares, strict=True)))
        for key, shares in allocations.items()
    ]


def _ancestor_chain(start, parents):
    chain = [start]
    while (parent := parents.get(chain[-1])) is not None and parent not in chain:
        chain.append(parent)
    return chain


def unit_funding_rollup(tables):
    tenant_by_unit = {row["unit_id"]: row["tenant_id"] for row in tables["org_units"]}
    parents = {
        row["unit_id"]: row["parent_unit_id"]
        for row in tables["org_units"]
        if tenant_by_unit.get(row["parent_unit_id"]) == row["tenant_id"]
    }
    subtree_units = defaultdict(set)
    direct_awards = defaultdict(set)
    for unit in tenant_by_unit:
        for ancestor in _ancestor_chain(unit, parents):
            subtree_units[ancestor].add(unit)
    for d in tables.awards.current:
        for unit in get_referenced_ids(d.read("Admin unit")):
            direct_awards[d.tenant, unit].add(d)
    for unit, tenant in tenant_by_unit.items():
        awards = {
            d
            for descendant in subtree_units[unit]
            for d in direct_awards[tenant, descendant]
        }
        counts = len(subtree_units[unit]), len(direct_awards[tenant, unit]), len(awards)
        yield unit, tenant, *counts, total(d.amount for d in awards)


def orphan_lookups(tables):
    tenant_by_key = {
        ("Admin unit", row["unit_id"]): row["tenant_id"] for row in tables["org_units"]
    }
    known_keys = {("Sponsor", row["sponsor_id"]) for row in tables["sponsors"]} | set(
        tenant_by_key
    )
    for d in tables.awards.current:
        reference_counts = Counter(
            (name, id_of(item))
            for name in ("Sponsor", "Admin unit")
            for item in items(d.read(name))
        )
        for key, count in reference_counts.items():
            if key not in known_keys:
                yield d.tenant, d.id, *key, (
                    "no_reference" if key[1] is None else "unknown"
                ), count
            elif tenant_by_key.get(key, d.tenant) != d.tenant:
                yield d.tenant, d.id, *key, "other_tenant", count


def proposal_award_conversion(tables):
    def get_earliest_date(documents):
        return min(
            (
                timestamp.date()
                for timestamp in drop_nulls(d.created for d in documents)
            ),
            default=None,
        )

    proposals, awards = (
        group_by(
            (d for d in build.current if d["projectId"] is not None),
            lambda d: (d.tenant, d["projectId"]),
        )
        for build in (tables.proposals, tables.awards)
    )
    cohorts = group_by(
        proposals,
        lambda key: (key[0], (day := get_earliest_date(proposals[key])) and day.year),
    )
    for cohort, keys in cohorts.items():
        intervals = [
            (get_earliest_date(proposals[key]), get_earliest_date(awards[key]))
            for key in keys
        ]
        days_to_award = [
            (end - start).days for start, end in intervals if start and end
        ]
        yield (
            *cohort,
            len(keys),
            sum(bool(awards[key]) for key in keys),
            total(
                d.read("requested-amount", "number")
                for key in keys
                for d in proposals[key]
            ),
            total(d.amount for key in keys for d in awards[key]),
            fmean(days_to_award) if days_to_award else None,
        )


def award_lineage(tables):
    awards = tables.awards.current
    awards_by_number = group_by(
        (d for d in awards if d["awardNumber"] is not None),
        lambda d: (d.tenant, d["awardNumber"]),
    )
    parents = {
        d.id: min(
            (
                other.id
                for other in awards_by_number[d.tenant, d["awardLegacyNumber"]]
                if other is not d
            ),
            default=None,
        )
        for d in awards
    }
    chains = {d.id: _ancestor_chain(d.id, parents) for d in awards}
    tree_sizes = Counter(chain[-1] for chain in chains.values())
    for d in awards:
        root = chains[d.id][-1]
        lineage = (
            (root, len(chains[d.id]) - 1, tree_sizes[root])
            if parents[root] is None
            else [None] * 3
        )
        yield d.tenant, d.id, parents[d.id], *lineage


def collaboration_groups(tables):
    components, award_counts = {}, Counter()
    for d in tables.awards.current:
        team = {
            (d.tenant, person) for person in get_referenced_ids(d.read("research-team"))
        }
        award_counts.update(team)
        merged = team.union(*(components.get(person, ()) for person in team))
        components.update(dict.fromkeys(merged, merged))
    return [
        (*person, award_counts[person], min(component)[1], len(component))
        for person, component in components.items()
    ]


def effort_overcommitment(tables):
    commitments_by_person = defaultdict(list)
    for d in tables.awards.current:
        start = d.read("start", "date")
        end = d.read("end date", "date")
        if d.status == "active" and start and end:
            members = (
                item
                for item in items(d.read("research-team"))
                if id_of(item) is not None
            )
            for person, entries in group_by(members, id_of).items():
                effort = max(
                    0, *(read(item.get("effort"), "number") or 0 for item in entries)
                )
                commitments_by_person[d.tenant, person].append(
                    (start.toordinal(), end.toordinal(), effort)
                )
    for person, commitments in commitments_by_person.items():
        daily_effort = Counter()
        for start, end, effort in commitments:
            daily_effort.update(dict.fromkeys(range(start, end + 1), effort))
        if overcommitted_days := [
            day for day in daily_effort if daily_effort[day] > 100
        ]:
            peak_day = min(
                overcommitted_days, key=lambda day: (-daily_effort[day], day)
            )
            yield *person, daily_effort[peak_day], date.fromordinal(peak_day), len(
                overcommitted_days
            )
