"""Small input tables for tests.

All names and text are synthetic, and many records are intentionally malformed.
"""

from __future__ import annotations

import json
import random
import re
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TIME, TEXT = pa.timestamp("us"), pa.string()
DELIVERY_COLUMNS = {
    "load_id": pa.int64(),
    "sender": TEXT,
    "loaded_at": TIME,
    "raw": TEXT,
}
TABLE_COLUMNS = {
    "award_versions": DELIVERY_COLUMNS,
    "proposal_versions": DELIVERY_COLUMNS,
    "migrated_award_versions": DELIVERY_COLUMNS,
    "warehouse_schemas": {"schema_name": TEXT, "created_at": TIME},
    "warehouse_columns": {
        "table_schema": TEXT,
        "table_name": TEXT,
        "column_name": TEXT,
        "ordinal_position": pa.int32(),
        "data_type": TEXT,
        "column_comment": TEXT,
    },
    "tenant_history": {
        "change_id": pa.int64(),
        "tenant_id": TEXT,
        "changed_at": TIME,
        "status": TEXT,
        "tier": TEXT,
    },
    "sponsors": dict.fromkeys(["sponsor_id", "sponsor_name", "sponsor_kind"], TEXT),
    "org_units": dict.fromkeys(
        ["unit_id", "tenant_id", "parent_unit_id", "unit_name"], TEXT
    ),
}

EARLY = datetime(2024, 2, 1)
LATE = datetime(2024, 9, 1)


def write_table(path: Path, rows, columns=DELIVERY_COLUMNS) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(columns)), path)


def write_tables(folder: Path, **tables) -> str:
    """Write all input tables to a folder as Parquet. Omitted tables are written empty."""
    for name, columns in TABLE_COLUMNS.items():
        write_table(folder / f"{name}.parquet", tables.get(name, []), columns)
    return str(folder)


def make_element(element_id, answer=None, widget_type="text", **properties) -> dict:
    return {"id": element_id, "type": widget_type, "answer": answer, **properties}


def make_award(tenant, award_id, version, *elements, **properties) -> str:
    header = {"tenantId": tenant, "awardId": award_id, "modificationNumber": version}
    return json.dumps({**header, **properties, "formElements": elements})


def make_deliveries(*payloads, loaded_at=EARLY, first_id=1) -> list[tuple]:
    return [
        (load_id, "feed", loaded_at, raw)
        for load_id, raw in enumerate(payloads, start=first_id)
    ]


# Strings of the form <<...>> are written to JSON unquoted, to allow numeric literals that
# json.dumps cannot produce.
NUMBERS = [
    0,
    7,
    1200,
    -3,
    2.5,
    "-2.5",
    " 12 ",
    "+5",
    "$1,200",
    "",
    "1e3",
    "5.",
    ".5",
    "12\n",
    10**20 + 1,
]
NUMBERS += [
    "<<1e3>>",
    "<<2.50>>",
    "<<1.5E10>>",
    "<<25e-7>>",
    "<<-0.0>>",
    10**20 + 3,
    "9" * 39,
    True,
]
DATES = [
    "2023-03-01",
    "2023-12-31T23:00:00-05:00",
    " 2024-02-29 ",
    "2023-02-29",
    "03/04/2022",
    "2024-1-1",
]
DATES += [
    "2024-06-30 10:00:00.123456Z",
    "2024-01-01T24:00:00",
    "0000-01-01",
    "2024-01-01Z",
    20240101,
]
FLAGS = [True, False, "Y", "no", " t ", "TRUE", 1, 0, "maybe", "on", "yes\t"]
TEXTS = [
    "plain",
    "a, b",
    "it's",
    'say "hi"',
    "back\\slash",
    "two\nlines",
    "é😀",
    " ",
    "",
    "[1]",
    "1.0",
    "null",
]
NESTED_VALUES = [
    [],
    {},
    [None],
    ["x", "x", None, ""],
    [[1, 2], {"b": 1, "a": "<<1e2>>"}],
    {"id": 1, "ID": "2"},
]
ALL_VALUES = [None, *NUMBERS, *DATES, *FLAGS, *TEXTS, *NESTED_VALUES]
VERSIONS = [
    None,
    "3",
    "10",
    "9",
    "",
    2.5,
    -1,
    -10,
    -1.5,
    True,
    [1],
    {"a": 1},
    63,
    64,
    300,
    5000,
]
VERSIONS += [10**15, 10**15 + 1, "<<2.0>>", "<<1e1>>", 0, 0]

TENANTS = (
    ["velmorath-u"] * 5
    + ["north-u"] * 3
    + ["007", "007", "Twin-U", "late-u", "école", "x" * 260]
)
INVALID_PAYLOADS = [
    None,
    "",
    " \t\r\n",
    "\x0c",
    "{bad",
    "[1]",
    '"ping"',
    "null",
    "7",
    "{}",
    "NaN",
    "\ufeff{}",
]
INVALID_PAYLOADS += [
    make_award("", "A1", 1),
    make_award("north-u", "", 1),
    make_award("north-u", None, 1),
]
INVALID_PAYLOADS += [
    make_award("north-u", "A1", 99) + suffix
    for suffix in (" x", "{}", ",1", "]", ',"1"]')
]
INVALID_PAYLOADS += [
    make_award("north-u", "A1", 99)[:-1] + suffix
    for suffix in ("", ',"a":{"b":1,"b":1}}', ",}")
]


class _SampleGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def mostly(self, default, alternatives, probability=0.8):
        return (
            default if self.random.random() < probability else self.pick(alternatives)
        )

    def records(self, prefix: str, id_count: int, **extra_fields):
        def make_record():
            record = {
                "id": f"{prefix}{self.random.randrange(id_count)}",
                "name": self.pick([None, *TEXTS]),
            }
            record |= {name: self.pick(values) for name, values in extra_fields.items()}
            return self.mostly(
                record, [None, "bare", {"name": "no id"}, {"id": None}, {"id": 5}], 0.85
            )

        return self.mostly(
            [make_record() for _ in range(self.random.randrange(4))],
            [make_record(), None],
        )

    def subform(self, name: str, depth: int = 0) -> dict:
        def make_row():
            form = [
                make_element("cost", self.pick(NUMBERS), "number"),
                make_element("note", self.pick(TEXTS)),
            ]
            form.append(
                self.pick(
                    [
                        None,
                        make_element("Row key", 1),
                        make_element("cost", 5, "number"),
                    ]
                )
            )
            if depth < 4 and self.random.random() < 0.5:
                form.append(self.subform("part/s", depth + 1))
            return self.mostly(
                {"formElements": form}, [None, 3, {}, {"formElements": {"id": "x"}}]
            )

        rows = [make_row() for _ in range(self.random.randrange(3))]
        return make_element(
            name, self.mostly(rows, [None, "none", {"formElements": []}]), "subform"
        )

    def form(self, tenant: str, after_cutover: bool, amount_field: str) -> list:
        def make_drifting_element(name, old_type, new_type):
            header = self.pick([None, "", name, "PI's \\ note ${x}"])
            return make_element(
                name,
                self.pick(ALL_VALUES),
                new_type if after_cutover else old_type,
                columnHeader=header,
            )

        start_date = f"2023-{self.random.randint(1, 12):02}-01"
        efforts = [50, 60, 100, 100, 120, 25.5, "75", 0, -5, None, "half"]
        form = [
            make_element(
                amount_field,
                self.mostly(self.pick([100, 250, 9000]), NUMBERS),
                "number",
            ),
            make_element(
                "start", self.mostly(start_date, DATES), "date", columnHeader="Start"
            ),
            make_element("end date", self.mostly("2023-10-01", DATES), "date"),
            make_element(
                "cost.share", self.pick(FLAGS), "text" if tenant == "007" else "boolean"
            ),
            make_element(
                "activity type", self.pick(["Research", "Service", None, 5]), "radio"
            ),
            make_element(
                "Sponsor", self.records("S", 16), "select", lookupType="sponsor"
            ),
            make_element(
                "Admin unit",
                self.records("U", 26),
                "select",
                lookupType=self.pick(["unit", "", "a/b"]),
            ),
            make_element(
                "research-team",
                self.records("P", 3 if tenant == "velmorath-u" else 25, effort=efforts),
                "researchTeam",
            ),
            make_element(
                "keywords",
                self.pick(NESTED_VALUES + TEXTS),
                extraSettings={"multi": self.pick([True, "Y"])},
            ),
            make_element(
                "tags", self.pick(ALL_VALUES), extraSettings={"multi": after_cutover}
            ),
            make_element(
                "sites",
                self.pick(ALL_VALUES),
                extraSettings=5 if after_cutover else {"multi": 1},
            ),
            make_element("z" * 300, self.pick(NESTED_VALUES), lookupType="long"),
            make_element(
                self.pick(["ref-no", "ref.no", "ref no"]), self.pick(NUMBERS), "one"
            ),
            make_element(
                self.pick(["", "2nd", "Order", "award number", 7, "load_id", "cells"]),
                self.pick(TEXTS),
            ),
            make_element(
                self.pick(["Notes", "notes"]) if after_cutover else "Notes",
                self.pick(TEXTS),
            ),
            make_element("added later" if after_cutover else "retired", "12", None),
            make_drifting_element("to number", "text", "number"),
            make_drifting_element("to text", "number", "text"),
            make_drifting_element("to date", "researchTeam", "date"),
            make_drifting_element("to flag", "number", "boolean"),
            self.subform("budget"),
            self.pick(
                [
                    None,
                    5,
                    {"type": "divider"},
                    {"id": None},
                    make_element(amount_field, self.pick(ALL_VALUES), "number"),
                ]
            ),
        ]
        return self.mostly(
            [element for element in form if self.random.random() < 0.85],
            [[], None, {}, [None]],
            0.9,
        )

    def document(
        self, product: str, doc_index: int, version, tenant: str, loaded_at: datetime
    ) -> str:
        after_cutover = loaded_at >= datetime(2024, 7, 1)
        if after_cutover and tenant == "Twin-U":
            tenant = self.pick(["Twin-U", "twin_u"])
        if tenant == "late-u" and not after_cutover:
            tenant = "north-u"
        saved_at = loaded_at - timedelta(
            minutes=self.pick([0, 0, 30, -90, 1440, 1441, 900_000])
        )
        users = ["bot", "bot", "bot", "ann", "Ann", "", None]
        statuses = (
            ["active"] * 4 + ["closed"]
            if product == "award"
            else ["funded", "funded", "declined"]
        )
        body = {
            "tenantId": tenant,
            f"{product}Id": f"{product[0].upper()}{doc_index}",
            f"{product}Number": self.mostly(f"N{doc_index}", [None, "N0", 14]),
            f"{product}LegacyNumber": self.pick(
                [f"N{(doc_index + offset) % 70}" for offset in (0, 1, 1, -1, 14)]
                + [None]
            ),
            "modificationNumber": version,
            "projectId": self.pick([f"J{doc_index % 28}", f"J{doc_index % 28}", None]),
            "projectNumber": self.pick([12, "12", 1.50]),
            "projectTitle": self.pick([None, *TEXTS]),
            "adminTeamMembers": self.pick(
                [
                    ["ann"],
                    ["bot", "ann", "ann"],
                    ["ann", "bot"],
                    "bot",
                    None,
                    *NESTED_VALUES,
                ]
            ),
            "statusKey": self.mostly(self.pick(statuses), [None, "Active", ""]),
            "statusName": self.pick([None, "On hold", "select", "1st", ""]),
            "createdUser": self.pick(users),
            "updatedUser": self.pick(users),
            "createDate": self.mostly(saved_at.isoformat(), DATES),
            "updateDate": self.mostly(
                saved_at.isoformat(), [None, "", 17, "2023-02-30T00:00:00"], 0.93
            ),
            "createdDate": self.pick([None, 1645802565000, "2022-02-25"]),
            "formElements": self.form(
                tenant,
                after_cutover,
                "total-amount" if product == "award" else "requested-amount",
            ),
        }
        body = {
            name: value
            for name, value in body.items()
            if value is not None or self.pick([0, 1])
        }
        payload = json.dumps(
            body,
            indent=self.pick([None, None, 1]),
            ensure_ascii=self.pick([True, False]),
        )
        return re.sub('"<<(.*?)>>"', r"\1", payload)

    def arrival(self) -> datetime:
        days = [
            (2022, 3, 13),
            (2023, 10, 3),
            (2023, 12, 31),
            (2024, 1, 1),
            (2024, 3, 10),
            (2024, 7, 1),
            (2025, 1, 2),
        ]
        return datetime(*self.pick(days)) + timedelta(
            minutes=15 * self.random.randrange(14)
        )

    def deliveries(self, product: str, doc_count: int) -> list[tuple]:
        events = [(self.arrival(), raw) for raw in INVALID_PAYLOADS]
        events.append((EARLY, make_award("empty-u", "E1", 0)))
        events.append(
            (EARLY, make_award("clash-u", "C1", 0, make_element("Status key", "x")))
        )
        events += [
            (EARLY, make_award("gone-u", "G1", 0, make_element("Sponsor", "x"))),
            (LATE, make_award("gone-u", "G1", 1)),
        ]
        for doc_index in range(doc_count):
            for version in range(40 if doc_index == 0 else self.random.randint(1, 5)):
                tenant = self.mostly(TENANTS[doc_index % len(TENANTS)], TENANTS, 0.93)
                loaded_at = self.arrival()
                raw_version = self.mostly(version * (1 if doc_index else 20), VERSIONS)
                events.append(
                    (
                        loaded_at,
                        self.document(
                            product, doc_index, raw_version, tenant, loaded_at
                        ),
                    )
                )
        events += [(self.arrival(), raw) for _, raw in self.random.sample(events, 15)]
        self.random.shuffle(events)
        rows = [
            (load_id, self.pick(["feed-1", "feed-2", None]), *event)
            for load_id, event in enumerate(events)
        ]
        return rows + self.random.choices(rows, k=25)


def _make_exponent_id_deliveries() -> list[tuple]:
    """Build two versions of one award, with numeric IDs in plain and scientific notation."""

    def make_version(version: int, thousand_literal: str, twenty_literal: str) -> str:
        header = {
            "projectNumber": "<<1.5e10>>",
            "projectTitle": {"part": [twenty_literal, "2.0"]},
        }
        multi_select = {
            **make_element("picks", "a,b"),
            "extraSettings": {"multi": "<<1e0>>"},
        }
        records = [
            {"id": twenty_literal, "name": thousand_literal, "effort": 60},
            {"id": 20},
        ]
        form = make_element(thousand_literal, "1e3,"), make_element(
            "Sponsor", records, lookupType="sponsor"
        )
        payload = make_award(
            "north-u", thousand_literal, version, *form, multi_select, **header
        )
        return re.sub('"<<(.*?)>>"', r"\1", payload)

    return make_deliveries(
        make_version(0, "<<1000>>", "<<20>>"),
        make_version(1, "<<1e3>>", "<<2E+1>>"),
        first_id=5000,
    )


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate a few hundred deliveries and their lookup tables, covering many edge cases."""
    generator = _SampleGenerator(seed)
    pick = generator.pick
    schemas = [
        "ANALYTICS_VELMORATH_U",
        "ANALYTICS_007",
        "analytics_north_u",
        "ANALYTICS_ÉCOLE",
    ]
    table_names = [
        "INTER_FACT_AWARD",
        "FACT_AWARD",
        "BRDG_AWARD_SPONSOR",
        "BRDG_AWARD_OLD",
        "BRDGXAWARD_X",
    ]
    column_names = [
        "AWARD_ID",
        "award_key",
        "TOTAL_AMOUNT",
        "_START",
        "SPONSOR",
        "keywords",
        "NOTES",
        "GONE",
    ]
    statuses = ["active", "closed", "closed", "Closed", None]
    history = [
        (
            change_id,
            pick([*TENANTS, "nobody"]),
            generator.arrival(),
            pick(statuses),
            pick(["gold", None]),
        )
        for change_id in range(40)
    ]
    history += [
        (40, "007", datetime(2025, 2, 1), "active", None),
        (41, "007", datetime(2025, 2, 1), "closed", None),
    ]
    parents = [None, *range(9), 11, 12, 10, 12, 14, 99, 3, 16, 17, 17, None, 20, 20, 22]
    return {
        "award_versions": generator.deliveries("award", 70)
        + _make_exponent_id_deliveries(),
        "migrated_award_versions": make_deliveries(
            make_award("moved-u", "A1", 0, make_element("funder", {"id": 1}))
        ),
        "proposal_versions": generator.deliveries("proposal", 45),
        "warehouse_schemas": [(name, None) for name in [*schemas, "ANALYTICS_GONE_U"]],
        "warehouse_columns": [
            (
                schema,
                table,
                name,
                position,
                pick(["NUMBER", "DATE", "VARIANT"]),
                pick([None, "", "Start"]),
            )
            for schema in schemas
            for table in table_names
            for position, name in enumerate(column_names)
        ],
        "tenant_history": history + history[:5],
        "sponsors": [
            (f"S{i}", pick([None, "Fund"]), pick([None, "state", "federal"]))
            for i in range(12)
        ],
        "org_units": [
            (
                f"U{i}",
                "velmorath-u" if i < 16 else "north-u",
                None if parent is None else f"U{parent}",
                None,
            )
            for i, parent in enumerate(parents)
        ],
    }
