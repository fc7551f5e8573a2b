"""Naming, quoting and array helpers for the DataFrame API and SQL.

Each helper is defined once as a SQL expression, so jobs and analysts' queries always produce the
same names. The Python callables take column names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SCHEMA_PREFIX = "analytics_"

# Keywords that the warehouse's SQL dialect does not allow as column names.
RESERVED_WORDS = """
    ACCOUNT ALL ALTER AND ANY AS BETWEEN BY CASE CAST CHECK COLUMN CONNECT CONNECTION CONSTRAINT
    CREATE CROSS CURRENT CURRENT_DATE CURRENT_TIME CURRENT_TIMESTAMP CURRENT_USER DATABASE DELETE
    DISTINCT DROP ELSE EXISTS FALSE FOLLOWING FOR FROM FULL GRANT GROUP GSCLUSTER HAVING ILIKE IN
    INCREMENT INNER INSERT INTERSECT INTO IS ISSUE JOIN LATERAL LEFT LIKE LOCALTIME LOCALTIMESTAMP
    MINUS NATURAL NOT NULL OF ON OR ORDER ORGANIZATION QUALIFY REGEXP REVOKE RIGHT RLIKE ROW ROWS
    SAMPLE SCHEMA SELECT SET SOME START TABLE TABLESAMPLE THEN TO TRIGGER TRUE TRY_CAST UNION
    UNIQUE UPDATE USING VALUES VIEW WHEN WHENEVER WHERE WITH
""".split()

_NEEDS_UNDERSCORE = f"(?i)^(?=[0-9]|(?:{'|'.join(RESERVED_WORDS)})?$)"


@dataclass(frozen=True)
class SqlHelper:
    """A scalar SQL expression template with positional placeholders for its arguments.

    When registered as a SQL function, it has one fixed ``data_type`` and may need its own ``body``.
    """

    name: str
    purpose: str
    parameters: tuple[str, ...]
    data_type: str
    expression: str
    body: str = ""

    def sql(self, *args: str) -> str:
        return self.expression.format(*args)

    def __call__(self, *columns: str) -> Column:
        return F.expr(self.sql(*columns))

    def register(self, spark: SparkSession, database: str | None) -> None:
        function = (
            f"FUNCTION {database}.{self.name}"
            if database
            else f"TEMP FUNCTION {self.name}"
        )
        signature = ", ".join(f"{name} {self.data_type}" for name in self.parameters)
        spark.sql(
            f"CREATE OR REPLACE {function}({signature}) RETURNS {self.data_type} "
            f"COMMENT '{self.purpose}' RETURN {self.body or self.sql(*self.parameters)}"
        )


sqlize_tenant_id = SqlHelper(
    "sqlize_tenant_id",
    "A tenant id with underscores for hyphens, at most 254 characters long",
    ("tenant_id",),
    "STRING",
    "left(replace({0}, '-', '_'), 254)",
)

sqlize_column = SqlHelper(
    "sqlize_column",
    "Any text as a column name of 1 to 250 letters, digits and underscores",
    ("field_id",),
    "STRING",
    f"left(regexp_replace(regexp_replace({{0}}, '[^A-Za-z0-9]+', '_'), '{_NEEDS_UNDERSCORE}', '_'),"
    " 250)",
)

array_compare = SqlHelper(
    "array_compare",
    "The entries of the second list that the first lacks, in order and with repeats",
    ("known", "candidates"),
    # Any array can be passed as variants, which preserves number, string and boolean types.
    "ARRAY<VARIANT>",
    "filter({1}, entry -> size(array_intersect({0}, array(entry))) = 0)",
    "filter(candidates, entry -> NOT exists(known, other -> to_json(other) <=> to_json(entry)))",
)

# Use chr(92) for the backslash because its literal syntax depends on the session's parser settings.
escape_comment = SqlHelper(
    "escape_comment",
    "Text as a quoted SQL string literal",
    ("label",),
    "STRING",
    "quote(replace(coalesce({0}, ''), chr(92), repeat(chr(92), 2)))",
)


def register_functions(spark: SparkSession, database: str | None = None) -> None:
    """Register the four helpers as SQL functions. Spark inlines the calls.

    They are session-scoped unless ``database`` is given, in which case they persist in the catalog.
    """
    for helper in (sqlize_tenant_id, sqlize_column, array_compare, escape_comment):
        helper.register(spark, database)


def tenant_schema(tenant_id: str) -> Column:
    """Return a tenant's schema name in uppercase."""
    return F.upper(F.concat(F.lit(SCHEMA_PREFIX), sqlize_tenant_id(tenant_id)))
