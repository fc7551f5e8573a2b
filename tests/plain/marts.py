"""Expected rows for the jobs that publish data marts alongside the tenant models."""

from collections import Counter, defaultdict

from tests.plain.documents import iter_subform_rows
from tests.plain.terms import (
    Field,
    compact,
    get_field_definition,
    get_form_elements,
    group_by,
    id_of,
    items,
    newest,
    order,
    drop_nulls,
    read,
    sha256_hex,
    sqlize,
    text,
)


def bridge_json_items(tables):
    for d, field in tables.awards.bridge_cells:
        cell = d.cell(field)
        for position, item in enumerate(cell if isinstance(cell, list) else [cell]):
            if item is not None:
                keys = sha256_hex(d.tenant, d.id, field.name), sha256_hex(
                    d.tenant, d.id, text(item)
                )
                yield d.schema, d.id, field.name, position, text(item), *keys


def bridge_contents(build):
    cells = build.bridge_cells
    return Counter(
        (d.schema, f.name, d.id, text(item))
        for d, f in cells
        for item in items(d.cell(f))
    )


def incremental_bridge_refresh(tables):
    before = bridge_contents(tables.early)
    after = bridge_contents(tables.awards)
    return [
        (*key, before[key], after[key])
        for key in before | after
        if before[key] != after[key]
    ]


def lookup_dimensions(tables):
    references_by_key = defaultdict(list)
    for d in tables.awards.documents:
        for _, element in d.elements:
            for item in items(element.get("answer")):
                if (lookup := text(element.get("lookupType"))) and id_of(
                    item
                ) is not None:
                    references_by_key[d.tenant, lookup, id_of(item)].append(
                        (d, text(item.get("name")))
                    )
    for key, references in references_by_key.items():
        name_history = [
            (d.saved, d.load_id, name) for d, name in references if name is not None
        ]
        name_stats = max(name_history)[2] if name_history else None, len(
            {name for *_, name in name_history}
        )
        timestamps = [d.saved for d, _ in references]
        award_ids = {d.id for d, _ in references}
        yield *key, sha256_hex(compact(list(key))), *name_stats, min(timestamps), max(
            timestamps
        ), len(award_ids)


def cross_tenant_fact(tables):
    build = tables.awards
    for name, fields in group_by(
        build.fields, lambda field: field.name.lower()
    ).items():
        if 2 * len(fields) > len(build.layouts):
            types = {field.column_type for field in fields}
            common_type = min(types) if len(types) == 1 else "varchar"
            field_by_schema = {field.schema: field for field in fields}
            for d in build.modelled:
                value = (
                    d.shown(field_by_schema[d.schema])
                    if d.schema in field_by_schema
                    else None
                )
                yield d.tenant, d.id, name, common_type, value


def publish_subform_tables(tables):
    build = tables.awards
    rows_by_subform = defaultdict(list)
    for d in build.documents:
        for row, _, id_path in (
            iter_subform_rows(d.body) if d.schema in build.layouts else ()
        ):
            rows_by_subform[d.schema, id_path].append(
                (d, [element for _, element in get_form_elements(row)])
            )
    for (schema, id_path), rows in rows_by_subform.items():
        usages = [(d, e) for d, row in rows for e in row if e.get("type") != "subform"]
        usages_by_definition = group_by(
            usages, lambda usage: get_field_definition(usage[0].tenant, usage[1])
        )
        fields = [
            Field(
                definition,
                max(drop_nulls(d.updated for d, _ in field_usages), default=None),
            )
            for definition, field_usages in usages_by_definition.items()
        ]
        fields_by_id = group_by(fields, lambda field: field.id)
        column_types = {
            key: newest(candidates).column_type
            for key, candidates in fields_by_id.items()
        }
        current_rows = [row for d, row in rows if d is build.by_id[d.id][-1]]
        unmapped_count = sum(
            not _is_mapped(e, row, column_types) for row in current_rows for e in row
        )
        table_name = "sub_award_" + "__".join(map(sqlize, id_path)).lower()
        yield schema, table_name, len(current_rows), 7 + len(
            column_types
        ), unmapped_count


def _is_mapped(element, row, column_types):
    answer = element.get("answer")
    if answer is None or element.get("type") == "subform":
        return answer is None or isinstance(answer, list)
    candidate_answers = [
        e.get("answer")
        for e in row
        if id_of(e) == id_of(element) and e.get("type") != "subform"
    ]
    is_greatest = order(answer) == max(map(order, drop_nulls(candidate_answers)))
    return is_greatest and read(answer, column_types[id_of(element)]) is not None


def award_history_scd2(tables):
    for versions in tables.awards.versions:
        states = [(d.tenant, d.status, d.amount) for d in versions]
        starts = [
            i for i, state in enumerate(states) if i == 0 or state != states[i - 1]
        ]
        validity_bounds = [
            max(d.saved for d in versions[: start + 1]) for start in starts
        ] + [None]
        for index, (start, end) in enumerate(
            zip(starts, [*starts[1:], len(versions)], strict=True)
        ):
            first_version = versions[start]
            yield (
                first_version.id,
                index + 1,
                first_version.load_id,
                *states[start],
                end - start,
                *validity_bounds[index : index + 2],
            )
