"""Plain-Python reference logic for JSON values, documents, the field catalog and tenant models."""

from __future__ import annotations

import hashlib
import json
import re
from collections import defaultdict, namedtuple
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import cached_property

import pyarrow.parquet as pq

CUTOFF = datetime(2024, 7, 1)

# Reserved SQL keywords that cannot be column names, and columns that always get a bridge table.
RESERVED = set(
    """ACCOUNT ALL ALTER AND ANY AS BETWEEN BY CASE CAST CHECK COLUMN CONNECT CONNECTION CONSTRAINT
    CREATE CROSS CURRENT CURRENT_DATE CURRENT_TIME CURRENT_TIMESTAMP CURRENT_USER DATABASE DELETE
    DISTINCT DROP ELSE EXISTS FALSE FOLLOWING FOR FROM FULL GRANT GROUP GSCLUSTER HAVING ILIKE IN
    INCREMENT INNER INSERT INTERSECT INTO IS ISSUE JOIN LATERAL LEFT LIKE LOCALTIME LOCALTIMESTAMP
    MINUS NATURAL NOT NULL OF ON OR ORDER ORGANIZATION QUALIFY REGEXP REVOKE RIGHT RLIKE ROW ROWS
    SAMPLE SCHEMA SELECT SET SOME START TABLE TABLESAMPLE THEN TO TRIGGER TRUE TRY_CAST UNION UNIQUE
    UPDATE USING VALUES VIEW WHEN WHENEVER WHERE WITH""".split()
)
STANDARD_BRIDGES = set(
    """instrument_type income_type Sponsor Prime_sponsor Admin_unit research_team terms_conditions
    restrictions reporting_requirements""".split()
)

Definition = namedtuple("Definition", "tenant type lookup header id multi")


def group_by(records, key):
    groups = defaultdict(list)
    for record in records:
        groups[key(record)].append(record)
    return groups


def drop_nulls(values):
    return [value for value in values if value is not None]


def total(values):
    return sum(values) if (values := drop_nulls(values)) else None


def truncate_to_month(timestamp):
    return date(timestamp.year, timestamp.month, 1)


def sha256_hex(*parts):
    return (
        None if None in parts else hashlib.sha256("".join(parts).encode()).hexdigest()
    )


def _to_json(value):
    if isinstance(value, Decimal):
        fixed_point = format(value, "f")
        return (
            "0"
            if value == 0
            else (
                fixed_point.rstrip("0").rstrip(".")
                if "." in fixed_point
                else fixed_point
            )
        )
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_to_json(name)}:{_to_json(value[name])}" for name in sorted(value)
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_to_json, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def compact(value):
    return None if value is None else _to_json(value)


def text(value):
    return value if isinstance(value, str) else compact(value)


def get_json_type(value):
    type_names = {
        bool: "boolean",
        Decimal: "number",
        str: "string",
        dict: "object",
        list: "array",
    }
    return type_names.get(type(value), "null")


def order(value):
    type_rank = ["boolean", "number", "string", "object", "array", "null"].index(
        get_json_type(value)
    )
    return type_rank, value if type_rank < 2 else text(value) or ""


def items(value):
    return drop_nulls(value if isinstance(value, list) else [value])


def id_of(item):
    return text(item.get("id")) if isinstance(item, dict) else None


def get_referenced_ids(value):
    return set(drop_nulls(map(id_of, items(value))))


def read(value, column_type):
    if value is None or column_type == "variant":
        return value
    if column_type == "varchar":
        return text(value)
    trimmed = text(value).strip(" ")
    if column_type == "number":
        if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", trimmed):
            return None
        rounded = int(Decimal(trimmed).quantize(1, ROUND_HALF_UP, Context(prec=400)))
        return rounded if abs(rounded) < 10**38 else None
    if column_type == "boolean":
        true_literals = dict.fromkeys("true t yes y 1".split(), True)
        return (true_literals | dict.fromkeys("false f no n 0".split(), False)).get(
            trimmed.lower()
        )
    pattern = (
        r"(\d{4}-\d\d-\d\d)(?:([T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?)(?:Z|[+-]\d\d:\d\d)?)?"
    )
    if not (match := re.fullmatch(pattern, trimmed, re.ASCII)):
        return None
    try:
        timestamp = datetime.fromisoformat(match[1] + (match[2] or ""))
    except ValueError:
        return None
    return timestamp.date() if column_type == "date" else timestamp


def to_json_value(cell):
    if isinstance(cell, date):
        return cell.isoformat()
    return Decimal(cell) if type(cell) is int else cell


def show(cell, column_type):
    return compact(cell) if column_type == "variant" else text(to_json_value(cell))


def sqlize_tenant(tenant):
    return tenant.replace("-", "_")[:254]


def get_tenant_schema(tenant):
    return f"analytics_{sqlize_tenant(tenant)}".upper()


def sqlize(name):
    name = re.sub("[^A-Za-z0-9]+", "_", name)
    needs_prefix = name == "" or name[0].isdigit() or name.upper() in RESERVED
    return ("_" * needs_prefix + name)[:250]


def quote_sql_literal(label):
    return "'" + (label or "").replace("\\", "\\\\").replace("'", "\\'") + "'"


def get_form_elements(container):
    form = container.get("formElements") if isinstance(container, dict) else None
    entries = enumerate(form if isinstance(form, list) else [])
    return [
        (position, entry) for position, entry in entries if id_of(entry) is not None
    ]


def get_field_definition(tenant, element):
    settings = element.get("extraSettings")
    multi = (
        read(settings.get("multi"), "boolean") if isinstance(settings, dict) else None
    )
    attributes = (
        text(element.get(name)) for name in ("type", "lookupType", "columnHeader", "id")
    )
    return Definition(tenant, *attributes, bool(multi))


def _reject_json_constant(what):
    raise ValueError(what)


def validate_delivery(raw, product):
    """Return a raw payload's validation status and parsed JSON object (None if invalid)."""
    if not (raw or "").strip(" \t\r\n"):
        return "empty", None
    try:
        body = json.loads(
            raw,
            parse_int=Decimal,
            parse_float=Decimal,
            parse_constant=_reject_json_constant,
            object_pairs_hook=lambda p: (
                dict(p) if len(dict(p)) == len(p) else _reject_json_constant(p)
            ),
        )
    except ValueError:
        return "bad_json", None
    if not isinstance(body, dict):
        return "not_object", None
    if not text(body.get("tenantId")):
        return "no_tenant", None
    return ("ok", body) if text(body.get(f"{product}Id")) else (f"no_{product}", None)


class Document:
    def __init__(self, row, body, product):
        self.load_id = row["load_id"]
        self.loaded_at = row["loaded_at"]
        self.sender, self.raw = row["sender"], row["raw"]
        self.body, self.product = body, product
        self.tenant, self.id = self["tenantId"], self[f"{product}Id"]
        self.sqlized_tenant, self.schema = sqlize_tenant(
            self.tenant
        ), get_tenant_schema(self.tenant)
        self.status = self["statusKey"]
        self.created = read(body.get("createDate"), "timestamp")
        self.updated = read(body.get("updateDate"), "timestamp")
        self.saved = self.updated or self.loaded_at
        self.version = body.get("modificationNumber")
        self.rank = order(self.version), self.updated or datetime.min, self.load_id
        self.elements = get_form_elements(body)
        self.ids = [id_of(element) for _, element in self.elements]
        self.answers = {
            element_id: max(
                drop_nulls(element.get("answer") for _, element in entries),
                key=order,
                default=None,
            )
            for element_id, entries in group_by(
                self.elements, lambda pair: id_of(pair[1])
            ).items()
        }
        self.amount = self.read("total-amount", "number")

    def __getitem__(self, key):
        return text(self.body.get(key))

    def read(self, element_id, column_type="variant"):
        return read(self.answers.get(element_id), column_type)

    def cell(self, field):
        return self.read(field.id, field.column_type)

    def shown(self, field):
        return show(self.cell(field), field.column_type)

    @cached_property
    def definitions(self):
        return [
            get_field_definition(self.tenant, element) for _, element in self.elements
        ]

    @cached_property
    def common(self):
        product = self.product
        return {
            f"{product}_key": sha256_hex(self.id),
            "tenant_id": self.tenant,
            "tenant_key": sha256_hex(self.tenant),
            f"{product}_id": self.id,
            f"{product}_number": self[f"{product}Number"],
            "project_id": self["projectId"],
            "project_number": self["projectNumber"],
            "project_title": self["projectTitle"],
            "admin_team_members": compact(self.body.get("adminTeamMembers")),
            f"{product}_legacy_number": self[f"{product}LegacyNumber"],
            "review_status": self["reviewStatus"],
            "create_date": self.created,
            "update_date": self.updated,
            "status_name": self["statusName"],
            "status_key": self.status,
        }


class Field:
    def __init__(self, definition, last_used):
        self.tenant, self.type, self.lookup, self.header, self.id, self.multi = (
            definition
        )
        self.last_used = last_used
        self.sqlized_tenant, self.schema = sqlize_tenant(
            self.tenant
        ), get_tenant_schema(self.tenant)
        self.name = sqlize(self.id)
        bridge_reasons = {
            "lookup": self.lookup,
            "multi": self.multi,
            "standard": self.name in STANDARD_BRIDGES,
        }
        self.reason = next(
            (reason for reason, applies in bridge_reasons.items() if applies), None
        )
        self.bridge = self.reason is not None
        if self.bridge or self.type == "researchTeam":
            self.column_type = "variant"
        elif self.type in ("one", "number"):
            self.column_type = "number"
        else:
            self.column_type = (
                self.type if self.type in ("date", "boolean") else "varchar"
            )

    @property
    def described(self):
        tenant_names = self.tenant, self.sqlized_tenant
        return (
            *tenant_names,
            self.type,
            self.lookup,
            self.header,
            self.id,
            self.name,
            self.multi,
        )


def newest(fields):
    latest = max(field.last_used or datetime.max for field in fields)
    tied = [field for field in fields if (field.last_used or datetime.max) == latest]
    return min(
        tied, key=lambda field: [(part is None, part) for part in field.described]
    )


class Build:
    """Documents, field catalog and tenant models derived from a set of raw table rows."""

    def __init__(self, rows, product="award"):
        self.rows = rows
        self.deliveries = list({row["load_id"]: row for row in rows}.values())
        parsed_rows = (
            (row, validate_delivery(row["raw"], product)[1]) for row in self.deliveries
        )
        self.documents = [
            Document(row, body, product) for row, body in parsed_rows if body
        ]
        self.by_id = group_by(
            sorted(self.documents, key=lambda d: d.rank), lambda d: d.id
        )
        self.current = [history[-1] for history in self.by_id.values()]
        self.tenants = {document.tenant for document in self.documents}

    @cached_property
    def versions(self):
        return [
            list({compact(d.version): d for d in history}.values())
            for history in self.by_id.values()
        ]

    @cached_property
    def carriers(self):
        documents_by_definition = defaultdict(list)
        for document in self.documents:
            for definition in document.definitions:
                documents_by_definition[definition].append(document)
        return documents_by_definition

    @cached_property
    def definitions(self):
        return [
            Field(
                definition, max(drop_nulls(d.updated for d in documents), default=None)
            )
            for definition, documents in self.carriers.items()
        ]

    @cached_property
    def catalog(self):
        definitions_by_column = group_by(
            self.definitions, lambda field: (field.sqlized_tenant, field.name)
        )
        return sorted(
            map(newest, definitions_by_column.values()), key=lambda field: field.name
        )

    def refusal(self, tenant):
        if not re.fullmatch("[A-Za-z0-9_-]{1,200}", tenant):
            return "bad_name"
        has_collision = any(
            get_tenant_schema(other) == get_tenant_schema(tenant)
            for other in self.tenants - {tenant}
        )
        return "collision" if has_collision else None

    @cached_property
    def layouts(self):
        """Return the fields that become columns, grouped by tenant schema."""
        valid_tenants = {tenant for tenant in self.tenants if not self.refusal(tenant)}
        fields_by_schema = group_by(
            (f for f in self.catalog if f.tenant in valid_tenants), lambda f: f.schema
        )

        def drop_name_collisions(fields):
            names = [field.name.lower() for field in fields] + list(
                self.documents[0].common
            )
            return [field for field in fields if names.count(field.name.lower()) == 1]

        return {
            schema: drop_name_collisions(fields)
            for schema, fields in fields_by_schema.items()
        }

    @cached_property
    def fields(self):
        return [field for fields in self.layouts.values() for field in fields]

    @cached_property
    def modelled(self):
        return [d for d in self.current if d.elements and d.schema in self.layouts]

    @cached_property
    def by_schema(self):
        return group_by(self.modelled, lambda document: document.schema)

    @cached_property
    def bridge_cells(self):
        return [
            (d, f) for d in self.modelled for f in self.layouts[d.schema] if f.bridge
        ]


class InputTables:
    """Reader for the Parquet input tables in a directory."""

    def __init__(self, folder):
        self.folder = str(folder)

    def __getitem__(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def delivery_rows(self, product="award"):
        return [tuple(row.values()) for row in self[f"{product}_versions"]]

    @cached_property
    def awards(self):
        return Build(self["award_versions"])

    @cached_property
    def early(self):
        return Build(
            [row for row in self["award_versions"] if row["loaded_at"] < CUTOFF]
        )

    @cached_property
    def proposals(self):
        return Build(self["proposal_versions"], "proposal")
