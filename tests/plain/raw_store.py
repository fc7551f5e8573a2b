"""Expected rows for the jobs that process raw documents."""

from collections import Counter
from datetime import datetime

from tests.plain.terms import (
    CUTOFF,
    validate_delivery,
    group_by,
    get_json_type,
    sha256_hex,
)


def validate_documents(tables):
    row_counts = Counter(row["load_id"] for row in tables.awards.rows)
    documents = {document.load_id: document for document in tables.awards.documents}
    for row in tables.awards.deliveries:
        quality_metrics = [None] * 4
        if d := documents.get(row["load_id"]):
            form = d.body.get("formElements")
            skipped_count = len(form) - len(d.elements) if isinstance(form, list) else 0
            quality_metrics = (
                get_json_type(d.version) != "number",
                d.updated is None,
                len(d.elements),
                skipped_count,
            )
        yield row["load_id"], validate_delivery(row["raw"], "award")[0], row_counts[
            row["load_id"]
        ], *quality_metrics


def tenant_routing(tables):
    rejected_tenants = set(filter(tables.awards.refusal, tables.awards.tenants))
    for d in tables.awards.documents:
        yield d.load_id, d.tenant, d.id, d.sqlized_tenant, d.tenant in rejected_tenants, sha256_hex(
            d.raw
        )


def incremental_award_merge(tables):
    def get_batch_id(document):
        return (
            1
            + (document.loaded_at >= datetime(2024, 1, 1))
            + (document.loaded_at >= CUTOFF)
        )

    for award_id, history in tables.awards.by_id.items():
        stored, applied_batches = None, []
        for batch_id in (1, 2, 3, 2):
            batch = [
                document for document in history if get_batch_id(document) == batch_id
            ]
            if batch and (stored is None or batch[-1].rank > stored.rank):
                stored = batch[-1]
                applied_batches.append(batch_id)
        state = stored.load_id, stored.tenant, stored.status, stored.amount
        yield award_id, *state, applied_batches[0], applied_batches[-1], len(
            applied_batches
        )


def compact_raw_history(tables):
    build = tables.awards
    retention_reasons = {
        max(documents, key=lambda d: d.rank[1:]): "definition"
        for documents in build.carriers.values()
    }
    for documents in group_by(build.documents, lambda d: (d.tenant, d.id)).values():
        retention_reasons[max(documents, key=lambda d: d.rank)] = "latest"
    return [
        (d.load_id, d.tenant, d.id, retention_reasons.get(d, "archived"))
        for d in build.documents
    ]


def offboard_closed_tenants(tables):
    changes = sorted(
        tables["tenant_history"], key=lambda row: (row["changed_at"], row["change_id"])
    )
    closed_at = {
        c["tenant_id"]: c["changed_at"] if c["status"] == "closed" else None
        for c in changes
    }
    for product, build in (("award", tables.awards), ("proposal", tables.proposals)):
        for tenant, count in Counter(
            document.tenant for document in build.documents
        ).items():
            yield (
                product,
                tenant,
                closed_at.get(tenant),
                *((count, 0) if closed_at.get(tenant) else (0, count)),
            )
