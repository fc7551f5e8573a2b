"""Expected rows for the jobs that build and repair tenant models."""

from tests.plain.terms import (
    to_json_value,
    compact,
    group_by,
    id_of,
    drop_nulls,
    read,
    get_tenant_schema,
    sha256_hex,
    show,
    sqlize,
    text,
    total,
)


def pieces(cell):
    if cell is None:
        return []
    return "".join(char for char in text(cell) if char not in "[] ").split(",")


def table_sizes(build, product):
    for schema, fields in build.layouts.items():
        rows = build.by_schema[schema]
        yield schema, f"inter_fact_{product}", len(rows), 15 + len(fields)
        yield schema, f"fact_{product}", len(rows), 15 + len(fields)
        for field in fields:
            if field.bridge:
                row_count = sum(len(pieces(row.cell(field))) for row in rows)
                yield schema, f"brdg_{product}_{field.name.lower()}", row_count, 3


def build_tenant_models(tables):
    return table_sizes(tables.awards, "award")


def build_proposal_models(tables):
    return table_sizes(tables.proposals, "proposal")


def refresh_tenant_models(tables):
    initial, refreshed = tables.early, tables.awards
    for schema in {*initial.layouts, *refreshed.layouts}:
        old_fields, new_fields = (
            build.layouts.get(schema, []) for build in (initial, refreshed)
        )
        old_ids, new_ids = (
            {row.id for row in build.by_schema[schema]}
            for build in (initial, refreshed)
        )
        added_columns = {field.name for field in new_fields} - {
            field.name for field in old_fields
        }
        bridges = {
            field.name.lower() for field in old_fields + new_fields if field.bridge
        }
        counts = map(
            len,
            (
                added_columns,
                new_ids - old_ids,
                new_ids & old_ids,
                old_ids - new_ids,
                old_ids | new_ids,
                bridges,
            ),
        )
        yield schema, schema not in initial.layouts, *counts


def _stored_rows(tables):
    return {
        (row.schema, row.id): row
        for row in tables.early.modelled + tables.awards.modelled
    }


def resume_tenant_models(tables):
    return [
        (*key, sha256_hex(d.id), d.updated, d.status)
        for key, d in _stored_rows(tables).items()
    ]


def serve_tenant_models(tables):
    active_fields, seen_fields, rows = {}, {}, {}
    for run, build in enumerate((tables.early, tables.awards), start=1):
        for schema, fields in build.layouts.items():
            active_fields[schema], seen_fields[schema] = (
                fields,
                seen_fields.get(schema, []) + fields,
            )
            sponsor_fields = [field for field in fields if field.name == "Sponsor"]
            rows.setdefault(schema, {}).update(
                (
                    d.id,
                    (
                        d.updated,
                        any(d.cell(field) is not None for field in sponsor_fields),
                    ),
                )
                for d in build.by_schema[schema]
            )
        for schema, fields in active_fields.items():
            columns = {field.name for field in seen_fields[schema]}
            bridges = {field.name for field in seen_fields[schema] if field.bridge}
            counts = (
                15 + len(columns),
                len(bridges),
                15 + len(fields),
                len(rows[schema]),
            )
            last_updated = max(
                drop_nulls(updated for updated, _ in rows[schema].values()),
                default=None,
            )
            has_sponsor_field = any(field.name == "Sponsor" for field in fields)
            yield run, schema, *counts, last_updated, has_sponsor_field * sum(
                has_sponsor for _, has_sponsor in rows[schema].values()
            )


def publish_lookup_stars(tables):
    sponsor_names = {
        row["sponsor_id"]: row["sponsor_name"] for row in tables["sponsors"]
    }
    units_by_tenant = group_by(tables["org_units"], lambda row: row["tenant_id"])
    references = [
        (
            (d.tenant, field.lookup, id_of(item)),
            item,
            (d.schema, d.id, field.name, position),
        )
        for d, field in tables.awards.bridge_cells
        for cell in [d.cell(field)]
        for position, item in enumerate(cell if isinstance(cell, list) else [cell])
        if field.lookup and item is not None
    ]
    for (tenant, lookup, reference_id), group in group_by(
        references, lambda ref: ref[0]
    ).items():
        unit_names = {
            row["unit_id"]: row["unit_name"] for row in units_by_tenant[tenant]
        }
        lookup_names = {"sponsor": sponsor_names, "unit": unit_names}.get(lookup, {})
        embedded_names = drop_nulls(
            text(item.get("name")) for _, item, _ in group if reference_id is not None
        )
        name = max(
            drop_nulls([lookup_names.get(reference_id)]) or embedded_names, default=None
        )
        dimension_key = sha256_hex(compact([tenant, lookup, reference_id]))
        for *_, location in group:
            yield *location, lookup, reference_id, dimension_key, reference_id in lookup_names, name


def reconcile_tenant_models(tables):
    build = tables.awards

    def get_tenant_outcome(d):
        later_versions = build.by_id[d.id][build.by_id[d.id].index(d) + 1 :]
        outcomes = {
            "superseded": any(other.tenant == d.tenant for other in later_versions),
            "other_tenant": later_versions,
            "tenant_refused": build.refusal(d.tenant),
            "no_elements": not d.elements,
            "published": True,
        }
        return d.tenant, next(filter(outcomes.get, outcomes))

    if rejected_count := len(build.deliveries) - len(build.documents):
        yield None, "rejected", rejected_count, 0, None, None, None, None
    for key, documents in group_by(build.documents, get_tenant_outcome).items():
        stored_metrics = None, None, None
        if key[1] == "published":
            cells = [(f, d.cell(f)) for d in documents for f in build.layouts[d.schema]]
            amounts = (
                cell
                for f, cell in cells
                if (f.name, f.column_type) == ("total_amount", "number")
            )
            stored_metrics = (
                len(documents),
                len(drop_nulls(cell for _, cell in cells)),
                total(amounts),
            )
        answer_count = sum(len(drop_nulls(d.answers.values())) for d in documents)
        yield *key, len(documents), answer_count, total(
            d.amount for d in documents
        ), *stored_metrics


def provision_tenants(tables):
    existing_schemas = {row["schema_name"] for row in tables["warehouse_schemas"]}
    existing_tables = {
        (row["table_schema"], row["table_name"]) for row in tables["warehouse_columns"]
    }
    tenants_with_fields = {
        document.tenant for document in tables.awards.documents if document.elements
    }
    for tenant in tables.awards.tenants:
        schema = get_tenant_schema(tenant)
        actions = {
            "no_fields": tenant not in tenants_with_fields,
            "create_schema": schema not in existing_schemas,
            "create_table": (schema, "INTER_FACT_AWARD") not in existing_tables,
            "none": True,
        }
        yield tenant, schema, tables.awards.refusal(tenant) or next(
            filter(actions.get, actions)
        )


def _stored_columns(tables):
    columns = {}
    for run, build in enumerate((tables.early, tables.awards), start=1):
        for field in build.fields:
            columns.setdefault(field.schema, {}).setdefault(field.name, (field, run))
    return columns


def evolve_wide_schemas(tables):
    for schema, columns in _stored_columns(tables).items():
        for position, (field, run) in enumerate(columns.values(), start=16):
            yield schema, field.name, position, field.column_type, field.header or None, run


def preview_refresh(tables):
    for schema, columns in _stored_columns(tables).items():
        documents = [
            document
            for document in tables.awards.documents
            if document.schema == schema
        ]
        for field in (field for field, run in columns.values() if run == 2):
            first_seen = min(
                d.loaded_at for d in documents if field.name in map(sqlize, d.ids)
            )
            is_new_schema = schema not in tables.early.layouts
            yield schema, is_new_schema, field.name, field.column_type, field.bridge, first_seen


def upsert_wide_awards(tables):
    cells = {
        (row.schema, row.id, field.name): to_json_value(row.cell(field))
        for build in (tables.early, tables.awards)
        for row in build.modelled
        for field in build.layouts[row.schema]
    }
    columns = _stored_columns(tables)
    for key, row in _stored_rows(tables).items():
        for name, (field, _) in columns.get(row.schema, {}).items():
            value = show(
                read(cells.get((*key, name)), field.column_type), field.column_type
            )
            yield *key, row.updated, name, field.column_type, value


def publish_facts(tables):
    for row in tables.awards.modelled:
        fields = sorted(
            tables.awards.layouts[row.schema], key=lambda field: not field.bridge
        )
        for position, field in enumerate(fields, start=16):
            name = f"{field.name}_group_key" if field.bridge else field.name
            group_keys = {f"{f.name.lower()}_group_key" for f in fields if f.bridge}
            if not field.bridge and name.lower() in group_keys:
                name += "__answer"
            value = (
                sha256_hex(row.tenant, row.id, field.name)
                if field.bridge
                else row.shown(field)
            )
            yield row.schema, sha256_hex(
                row.id
            ), position, name, field.header or None, value


def publish_bridges(tables):
    for row, field in tables.awards.bridge_cells:
        for token in pieces(row.cell(field)):
            group_key = sha256_hex(row.tenant, row.id, field.name)
            yield row.schema, field.name, group_key, token, sha256_hex(
                row.tenant, row.id, token
            )


def prune_stale_awards(tables):
    current_keys = {(row.schema, row.id) for row in tables.awards.modelled}
    for key, row in _stored_rows(tables).items():
        if key not in current_keys:
            latest = tables.awards.by_id[row.id][-1]
            reason = (
                "tenant_refused"
                if tables.awards.refusal(row.tenant)
                else "form_emptied"
            )
            yield *key, row.load_id, latest.load_id, (
                "moved" if latest.tenant != row.tenant else reason
            )


def retype_stored_columns(tables):
    stored_types = {
        (field.schema, field.name): field.column_type for field in tables.early.fields
    }
    for field in tables.awards.fields:
        new_type = field.column_type
        if (
            old_type := stored_types.get((field.schema, field.name), new_type)
        ) != new_type:
            answers = drop_nulls(
                row.read(field.id) for row in tables.awards.by_schema[field.schema]
            )
            castable = [
                (read(answer, old_type) is not None, read(answer, new_type) is not None)
                for answer in answers
            ]
            gained = castable.count((False, True))
            lost = castable.count((True, False))
            castable_count = gained + castable.count((True, True))
            yield field.schema, field.name, old_type, new_type, len(
                answers
            ), castable_count, gained, lost
