"""Reference implementations of the field metadata and profiling jobs."""

from collections import Counter

from tests.plain.models import pieces
from tests.plain.terms import (
    compact,
    group_by,
    items,
    drop_nulls,
    quote_sql_literal,
    read,
    sha256_hex,
    show,
    sqlize,
    text,
)

COMMON_COLUMNS = (
    """award_key tenant_id tenant_key award_id award_number project_id project_number
    project_title admin_team_members award_legacy_number review_status create_date update_date
    status_name status_key""".split()
)


def stg_field_catalog(tables):
    return [(*field.described, field.last_used) for field in tables.awards.catalog]


def field_definitions(tables):
    return [(*field.described, field.last_used) for field in tables.awards.definitions]


def field_types(tables):
    for f in tables.awards.catalog:
        yield f.sqlized_tenant, f.name, f.type, f.column_type, f.bridge, f.reason


def normalize_field_ids(tables):
    usages = {
        (f.id, f.tenant)
        for f in tables.awards.definitions + tables.proposals.definitions
    }
    for name, tenant_count in Counter(name for name, _ in usages).items():
        yield name, sqlize(name), sqlize(name) != name, tenant_count


def field_name_collisions(tables):
    counts = Counter(
        (d.sqlized_tenant, id_) for d in tables.awards.documents for id_ in set(d.ids)
    )
    for (tenant, element_id), count in counts.items():
        name = sqlize(element_id)
        others = [
            sqlize(other) for t, other in counts if t == tenant and other != element_id
        ]
        case_collision = any(
            other != name and other.lower() == name.lower() for other in others
        )
        if any(
            flags := (name in others, case_collision, name.lower() in COMMON_COLUMNS)
        ):
            yield tenant, element_id, name, *flags, count


def data_dictionary(tables):
    for f in tables.awards.fields:
        targets = (
            (f"{f.name}_group_key", f"brdg_award_{f.name.lower()}")
            if f.bridge
            else (f.name, None)
        )
        yield f.schema, f.name, f.id, *targets, f.column_type, f.header, quote_sql_literal(
            f.header
        )


def recover_respelled_answers(tables):
    catalog = {
        (field.sqlized_tenant, field.name): field for field in tables.awards.catalog
    }
    for d in tables.awards.current:
        for name, ids in group_by(
            (id_ for id_ in d.ids if d.read(id_) is not None), sqlize
        ).items():
            field = catalog[d.sqlized_tenant, name]
            if field.id not in ids:
                answer = d.read(min(ids))
                value = show(read(answer, field.column_type), field.column_type)
                yield d.sqlized_tenant, d.id, name, field.id, min(ids), compact(
                    answer
                ), value


def _wide_columns(tables):
    rows = (
        row
        for row in tables["warehouse_columns"]
        if row["table_name"] == "INTER_FACT_AWARD"
    )
    return {(row["table_schema"], row["column_name"]): row for row in rows}


def schema_drift(tables):
    existing_columns = _wide_columns(tables)
    for f in tables.awards.catalog:
        has_column = (f.schema, f.name.upper()) in existing_columns
        yield *f.described, f.last_used, f"analytics_{f.sqlized_tenant}", has_column


def tenant_summary(tables):
    existing_columns = _wide_columns(tables)
    for tenant, fields in group_by(
        tables.awards.catalog, lambda f: f.sqlized_tenant
    ).items():
        name_lists = (
            [f.name for f in fields],
            [f.name for f in fields if f.bridge],
            [
                f.name
                for f in fields
                if (f.schema, f.name.upper()) not in existing_columns
            ],
        )
        yield tenant, *map(len, name_lists), *map(",".join, name_lists)


def non_null_cells(build, field):
    return drop_nulls(row.cell(field) for row in build.by_schema[field.schema])


def stored_column_audit(tables):
    fields = {
        (field.schema, field.name.upper()): field for field in tables.awards.fields
    }
    for key, row in _wide_columns(tables).items():
        if key[1] in map(str.upper, COMMON_COLUMNS):
            continue
        findings = [None] * 4
        if field := fields.get(key):
            expected_type = field.column_type.upper()
            comment_changed = (row["column_comment"] or "") != (field.header or "")
            findings = (
                expected_type,
                expected_type != row["data_type"],
                comment_changed,
                len(non_null_cells(tables.awards, field)),
            )
        yield *key, row["data_type"], field is None, *findings


def bridge_table_drift(tables):
    expected = {
        (f.schema, f"BRDG_AWARD_{f.name.upper()}"): f
        for f in tables.awards.fields
        if f.bridge
    }
    existing = {
        (row["table_schema"], row["table_name"]) for row in tables["warehouse_columns"]
    }
    for key, field in expected.items():
        state = "present" if key in existing else "missing"
        yield *key, state, field.name, len(non_null_cells(tables.awards, field))
    for key in existing - set(expected):
        if key[1].startswith("BRDG_AWARD_"):
            yield *key, "obsolete", None, None


def field_profile(tables):
    for f in tables.awards.fields:
        rows = tables.awards.by_schema[f.schema]
        answer_count = len(drop_nulls(row.read(f.id) for row in rows))
        value_counts = Counter(drop_nulls(row.shown(f) for row in rows))
        counts = (
            len(rows),
            sum(f.id in row.ids for row in rows),
            answer_count,
            answer_count - value_counts.total(),
        )
        top = min(
            value_counts.items(),
            key=lambda pair: (-pair[1], pair[0]),
            default=(None, 0),
        )
        max_length = max(map(len, value_counts), default=None)
        yield f.schema, f.name, f.column_type, *counts, len(
            value_counts
        ), max_length, *top


def suggest_field_types(tables):
    for field in tables.awards.fields:
        answers = drop_nulls(
            row.read(field.id) for row in tables.awards.by_schema[field.schema]
        )
        samples = [answer for answer in answers if text(answer).strip(" ")]
        if samples and field.column_type == "varchar":
            type_counts = {
                t: len(drop_nulls(read(s, t) for s in samples))
                for t in ("number", "date", "boolean")
            }
            type_counts["variant"] = sum(
                isinstance(sample, list | dict) for sample in samples
            )
            best = next(
                (t for t, n in type_counts.items() if 100 * n >= 95 * len(samples)),
                "varchar",
            )
            yield field.schema, field.name, len(samples), *type_counts.values(), best


def frequent_bridge_values(tables):
    field_values = [
        (f.name, text(item))
        for d, f in tables.awards.bridge_cells
        for item in items(d.cell(f))
    ]
    totals = Counter(name for name, _ in field_values)
    for (name, value), count in Counter(field_values).items():
        if 100 * count >= totals[name]:
            yield name, value, count, totals[name]


def fact_value_keys(tables):
    for d, field in tables.awards.bridge_cells:
        keys = sha256_hex(d.tenant, d.id, text(d.cell(field))), sha256_hex(
            d.tenant, d.id, field.name
        )
        yield d.schema, d.id, field.name, sha256_hex(d.id), sha256_hex(d.tenant), *keys


def key_audit(tables):
    def count_duplicates(keys):
        return len(drop_nulls(keys)) - len(set(drop_nulls(keys)))

    for f in (field for field in tables.awards.fields if field.bridge):
        rows = tables.awards.by_schema[f.schema]
        groups = [
            sha256_hex(d.tenant, d.id, f.name) for d in rows for _ in pieces(d.cell(f))
        ]
        row_keys = [
            sha256_hex(d.tenant, d.id, value)
            for d in rows
            for value in pieces(d.cell(f))
        ]
        for mode in ("name", "value"):
            keys = [
                sha256_hex(
                    d.tenant, d.id, f.name if mode == "name" else text(d.cell(f))
                )
                for d in rows
            ]
            key_set = set(keys)
            counts = (
                len(rows),
                keys.count(None),
                len(groups),
                sum(g not in key_set for g in groups),
            )
            duplicates = map(
                count_duplicates,
                ([sha256_hex(d.id) for d in rows], keys, groups, row_keys),
            )
            yield f.schema, f.name, mode, *counts, *duplicates


def audit_published_keys(tables):
    return [(*row[:2], *row[3:]) for row in key_audit(tables) if row[2] == "name"]
