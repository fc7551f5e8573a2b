"""Expected final tables for the streaming jobs."""

from datetime import timedelta
from decimal import Decimal

from tests.plain.portfolio import sponsor_totals
from tests.plain.terms import compact, group_by, truncate_to_month, sha256_hex, sqlize


def _group_deliveries(build, key):
    documents = {document.load_id: document for document in build.documents}
    for group_key, rows in group_by(build.deliveries, key).items():
        yield group_key, len(rows), [
            documents[r["load_id"]] for r in rows if r["load_id"] in documents
        ]


def monthly_intake(tables):
    for key, count, valid_documents in _group_deliveries(
        tables.awards, lambda r: (truncate_to_month(r["loaded_at"]), r["sender"])
    ):
        yield *key, len(valid_documents), count - len(valid_documents), sum(
            len(d.raw.encode()) for d in valid_documents
        )


def feed_health(tables):
    for key, count, valid_documents in _group_deliveries(
        tables.awards, lambda r: (r["sender"], r["loaded_at"].date())
    ):
        lags = [
            (d.loaded_at - d.updated).total_seconds()
            for d in valid_documents
            if d.updated
        ]
        yield (
            *key,
            count,
            count - len(valid_documents),
            sum(lag > 86400 for lag in lags),
            max(lags, default=None),
        )


def distinct_documents(tables):
    return {
        (sha256_hex(d.raw), d.tenant, d.id, compact(d.version))
        for d in tables.awards.documents
    }


def current_awards(tables):
    for d in tables.awards.current:
        yield d.id, d.load_id, d.tenant, compact(
            d.version
        ), d.status, d.updated, d.amount


def totals_by_sponsor(tables):
    sponsor_kinds = {
        row["sponsor_id"]: row["sponsor_kind"] for row in tables["sponsors"]
    }
    active_awards = (d for d in tables.awards.current if d.status == "active")
    return [
        (tenant, sponsor, sponsor_kinds.get(sponsor), *metrics)
        for tenant, sponsor, *metrics in sponsor_totals(active_awards)
    ]


def matches(tables):
    def group_by_project(documents):
        eligible = (d for d in documents if d.updated and d["projectId"] is not None)
        return group_by(eligible, lambda d: (d.tenant, d["projectId"]))

    initial_awards = group_by_project(
        d
        for d in tables.awards.documents
        if type(d.version) is Decimal and d.version == 0
    )
    funded_proposals = group_by_project(
        d for d in tables.proposals.documents if d.status == "funded"
    )
    return {
        (*project_key, proposal.id, award.id, proposal.updated, award.updated)
        for project_key, proposals in funded_proposals.items()
        for proposal in proposals
        for award in initial_awards[project_key]
        if timedelta(0) <= award.updated - proposal.updated <= timedelta(days=90)
    }


def sessions(tables):
    events = [
        d for d in tables.awards.documents if d.updated and d["updatedUser"] is not None
    ]
    events.sort(key=lambda d: d.updated)
    for user_key, user_events in group_by(
        events, lambda d: (d.tenant, d["updatedUser"])
    ).items():
        user_sessions = []
        for d in user_events:
            if not user_sessions or d.updated - user_sessions[-1][
                -1
            ].updated > timedelta(minutes=30):
                user_sessions.append([])
            user_sessions[-1].append(d)
        for session in user_sessions:
            yield *user_key, session[0].updated, session[-1].updated, len(session), len(
                {d.id for d in session}
            )


def field_catalog(tables):
    build = tables.awards
    definitions_by_column = group_by(
        build.carriers,
        lambda definition: (
            definition.tenant.replace("-", "_")[:254],
            sqlize(definition.id),
        ),
    )
    for f in build.catalog:
        definitions = definitions_by_column[f.sqlized_tenant, f.name]
        first_seen = min(
            d.loaded_at
            for definition in definitions
            for d in build.carriers[definition]
        )
        latest_definition = f.id, f.type, f.header, f.last_used, f.column_type, f.bridge
        yield f.sqlized_tenant, f.name, *latest_definition, len(definitions), first_seen


def wide_cells(tables):
    for d in tables.awards.modelled:
        for field in tables.awards.layouts[d.schema]:
            yield d.schema, d.id, field.name, field.column_type, d.shown(field)
