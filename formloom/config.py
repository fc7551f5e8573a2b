"""Product configuration: settings that differ between awards, proposals and future products."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    StringType,
    TimestampNTZType,
    VariantType,
)

SPARK_TYPES: Mapping[str, DataType] = {
    "varchar": StringType(),
    "number": DecimalType(38, 0),
    "date": DateType(),
    "boolean": BooleanType(),
    "variant": VariantType(),
    "timestamp": TimestampNTZType(),
}

# Column types supported for form fields; timestamps occur only in header columns.
FIELD_TYPES = ("varchar", "number", "date", "boolean", "variant")

# Form widgets whose answers are not stored as strings.
WIDGET_TYPES: Mapping[str, str] = {
    "boolean": "boolean",
    "date": "date",
    "number": "number",
    "one": "number",
    "researchTeam": "variant",
}

# Column names (case-sensitive) that get a bridge table regardless of widget settings.
STANDARD_BRIDGES = (
    "instrument_type",
    "income_type",
    "Sponsor",
    "Prime_sponsor",
    "Admin_unit",
    "research_team",
    "terms_conditions",
    "restrictions",
    "reporting_requirements",
)


def type_name(data_type: DataType) -> str:
    """Return the column type name for a Spark data type."""
    return next(
        name for name, spark_type in SPARK_TYPES.items() if spark_type == data_type
    )


@dataclass(frozen=True)
class HeaderColumn:
    """A column common to all tenants, populated from a top-level JSON key of the document."""

    name: str
    member: str
    type: str = "varchar"
    hashed: bool = False


def standard_header(
    product: str, id_member: str, tenant_member: str
) -> tuple[HeaderColumn, ...]:
    """Return a product's default common columns, in table order."""
    return (
        HeaderColumn(f"{product}_key", id_member, hashed=True),
        HeaderColumn("tenant_id", tenant_member),
        HeaderColumn("tenant_key", tenant_member, hashed=True),
        HeaderColumn(f"{product}_id", id_member),
        HeaderColumn(f"{product}_number", f"{product}Number"),
        HeaderColumn("project_id", "projectId"),
        HeaderColumn("project_number", "projectNumber"),
        HeaderColumn("project_title", "projectTitle"),
        HeaderColumn("admin_team_members", "adminTeamMembers", "variant"),
        HeaderColumn(f"{product}_legacy_number", f"{product}LegacyNumber"),
        HeaderColumn("review_status", "reviewStatus"),
        HeaderColumn("create_date", "createDate", "timestamp"),
        HeaderColumn("update_date", "updateDate", "timestamp"),
        HeaderColumn("status_name", "statusName"),
        HeaderColumn("status_key", "statusKey"),
    )


@dataclass(frozen=True)
class Product:
    """A document type and the naming and typing rules for its tables.

    Only ``name`` is required. With ``ids_per_tenant``, document ids are scoped to a tenant.
    Otherwise, records that share an id across tenants are versions of one document; the latest wins.
    """

    name: str
    id_member: str = ""
    tenant_member: str = "tenantId"
    version_member: str = "modificationNumber"
    form_member: str = "formElements"
    lookup_member: str = "lookupType"
    common_columns: tuple[HeaderColumn, ...] = ()
    widget_types: tuple[tuple[str, str], ...] = tuple(WIDGET_TYPES.items())
    standard_bridges: tuple[str, ...] = STANDARD_BRIDGES
    ids_per_tenant: bool = False

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[a-z][a-z0-9]*", self.name):
            raise ValueError(
                f"a product name is lower-case letters and digits, not {self.name!r}"
            )
        if not self.id_member:
            object.__setattr__(self, "id_member", f"{self.name}Id")
        if not self.common_columns:
            header = standard_header(self.name, self.id_member, self.tenant_member)
            object.__setattr__(self, "common_columns", header)
        required = {self.key_column, self.id_column, "tenant_id", "update_date"}
        if missing := required - set(self.common_names):
            raise ValueError(f"the common columns lack {sorted(missing)}")
        unknown_types = {column.type for column in self.common_columns} - set(
            SPARK_TYPES
        )
        unknown_types |= {column_type for _, column_type in self.widget_types} - set(
            FIELD_TYPES
        )
        if unknown_types:
            raise ValueError(f"unknown column types {sorted(unknown_types)}")

    @classmethod
    def from_config(cls, config: Mapping[str, Any]) -> Product:
        """Build a product from parsed JSON or TOML whose keys match this class's attributes.

        ``widget_types`` is a mapping that extends and overrides the defaults.
        """
        settings = dict(config)
        columns = settings.get("common_columns", ())
        settings["common_columns"] = tuple(HeaderColumn(**column) for column in columns)
        widget_types = {**WIDGET_TYPES, **settings.get("widget_types", {})}
        settings["widget_types"] = tuple(widget_types.items())
        settings["standard_bridges"] = tuple(
            settings.get("standard_bridges", STANDARD_BRIDGES)
        )
        return cls(**settings)

    @property
    def id_column(self) -> str:
        return f"{self.name}_id"

    @property
    def key_column(self) -> str:
        return f"{self.name}_key"

    @property
    def identity(self) -> tuple[str, ...]:
        """The natural key columns, shared by all versions of a document."""
        return (
            ("tenant_id", self.id_column) if self.ids_per_tenant else (self.id_column,)
        )

    @property
    def common_names(self) -> tuple[str, ...]:
        return tuple(column.name for column in self.common_columns)

    @property
    def wide_table(self) -> str:
        return f"inter_fact_{self.name}"

    @property
    def fact_table(self) -> str:
        return f"fact_{self.name}"

    @property
    def bridge_prefix(self) -> str:
        return f"brdg_{self.name}_"

    def bridge_table(self, field: str) -> str:
        return f"{self.bridge_prefix}{field}".lower()

    def owns(self, table: str) -> bool:
        """Return whether a table is one of this product's wide, fact or bridge tables."""
        return table in (self.wide_table, self.fact_table) or table.startswith(
            self.bridge_prefix
        )


AWARD = Product("award")
PROPOSAL = Product("proposal")
