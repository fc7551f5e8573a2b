"""Reference implementations of the jobs that extract document contents."""

from collections import Counter

from tests.plain.terms import (
    Field,
    compact,
    get_form_elements,
    group_by,
    id_of,
    items,
    get_json_type,
    drop_nulls,
    quote_sql_literal,
    get_tenant_schema,
    sha256_hex,
    sqlize,
    sqlize_tenant,
    text,
)

TYPES = ("varchar", "number", "date", "boolean", "variant")


def stg_documents(tables):
    for d in tables.awards.current:
        key, tenant, *common_values = list(d.common.values())[:11]
        dates = (compact(d.body.get(name)) for name in ("createdDate", "updatedDate"))
        metadata = (
            d[name]
            for name in ("createdUser", "updatedUser", "statusName", "statusKey")
        )
        form_json = compact(d.body.get("formElements"))
        yield tenant, key, *common_values, *dates, *metadata, form_json, d.sqlized_tenant


def stg_tenants(tables):
    return [
        (tenant, sqlize_tenant(tenant), get_tenant_schema(tenant))
        for tenant in tables.awards.tenants
    ]


def current_award_headers(tables):
    for d in tables.awards.current:
        yield d.load_id, *d.common.values(), d["createdUser"], d[
            "updatedUser"
        ], d.sqlized_tenant


def latest_versions_per_tenant(tables):
    for history in tables.awards.by_id.values():
        by_tenant = group_by(history, lambda document: document.tenant)
        for versions in by_tenant.values():
            d = versions[-1]
            counts = len(versions), len(by_tenant)
            yield (
                d.tenant,
                d.id,
                d.load_id,
                compact(d.version),
                d.updated,
                *counts,
                d is history[-1],
            )


def answers_long(tables):
    for d in tables.awards.current:
        for position, element in d.elements:
            yield (
                d.tenant,
                d.id,
                d.updated,
                position,
                id_of(element),
                compact(element.get("answer")),
            )


def typed_answers(tables):
    catalog = group_by(tables.awards.catalog, lambda field: field.sqlized_tenant)
    for d in tables.awards.current:
        for field in catalog[d.sqlized_tenant]:
            if d.read(field.id) is not None:
                value = (
                    d.shown(field) if field.column_type == "variant" else d.cell(field)
                )
                values = (
                    value if name == field.column_type else None for name in TYPES
                )
                yield d.sqlized_tenant, d.id, field.name, field.column_type, *values, value is None


def tenant_wide_awards(tables):
    schema = "ANALYTICS_VELMORATH_U"
    fields = {(f.name, f.column_type): f for f in tables.awards.layouts.get(schema, [])}
    typed_columns = [
        ("total_amount", "number"),
        ("_start", "date"),
        ("end_date", "date"),
        ("cost_share", "boolean"),
    ]
    text_columns = [
        ("activity_type", "varchar"),
        ("research_team", "variant"),
        ("keywords", "variant"),
    ]
    for d in tables.awards.by_schema[schema]:
        values = [
            d.cell(fields[key]) if key in fields else None for key in typed_columns
        ]
        values += [
            d.shown(fields[key]) if key in fields else None for key in text_columns
        ]
        yield d.id, sha256_hex(d.id), d["projectTitle"], d.status, d.updated, *values


def form_elements(tables):
    for d in tables.awards.documents:
        for (position, _), definition in zip(d.elements, d.definitions, strict=True):
            yield d.load_id, position, *Field(definition, None).described


def deploy_staging_layer(tables):
    field_counts = Counter(field.sqlized_tenant for field in tables.awards.catalog)
    for d in tables.awards.current:
        status = None if d["statusName"] is None else sqlize(d["statusName"])
        unanswered = compact(
            [pos for pos, element in d.elements if element.get("answer") is None]
        )
        title = quote_sql_literal(d["projectTitle"])
        yield d.id, d.schema, field_counts[d.sqlized_tenant], status, title, unanswered


def iter_subform_rows(parent, path=(), ids=()):
    """Recursively yield each subform row of a document or row, with its index and ID paths."""
    for position, element in get_form_elements(parent):
        if element.get("type") == "subform" and isinstance(element.get("answer"), list):
            for index, row in enumerate(element["answer"]):
                row_paths = (*path, str(position), str(index)), (*ids, id_of(element))
                yield row, *row_paths
                yield from iter_subform_rows(row, *row_paths)


def flatten_nested_forms(tables):
    for d in tables.awards.current:
        for row, path, ids in iter_subform_rows(d.body):
            for position, element in get_form_elements(row):
                paths = ".".join([*path, str(position)]), "/".join(
                    [*ids, id_of(element)]
                )
                answer = (
                    None if element.get("type") == "subform" else element.get("answer")
                )
                yield d.tenant, d.id, len(ids), *paths, text(
                    element.get("type")
                ), compact(answer)


def header_member_inventory(tables):
    documents = tables.awards.documents
    doc_counts = Counter(document.tenant for document in documents)
    occurrences = (
        (d.tenant, name, get_json_type(value), d.loaded_at)
        for d in documents
        for name, value in d.body.items()
    )
    for key, group in group_by(occurrences, lambda row: row[:3]).items():
        yield *key, len(group), len(group) / doc_counts[key[0]], min(group)[3], max(
            group
        )[3]


def get_admins(document):
    return [text(item) for item in items(document.body.get("adminTeamMembers"))]


def sql_functions(tables):
    for d in tables.awards.current:
        non_admins = [
            u
            for u in drop_nulls([d["createdUser"], d["updatedUser"]])
            if u not in get_admins(d)
        ]
        status = None if d["statusName"] is None else sqlize(d["statusName"])
        yield d.id, d.sqlized_tenant, status, quote_sql_literal(
            d["projectTitle"]
        ), compact(non_admins)
