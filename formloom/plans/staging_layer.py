"""Register the staging views and helper functions as persistent objects in Spark's catalog.

A persistent view is stored as SQL, so any later session can use it without this library. The views
in :mod:`formloom.reports.staging` are therefore duplicated here in SQL, and tests check for parity.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from formloom.config import AWARD, Product
from formloom.functions.casts import BOOLEAN_PATTERN, TIMESTAMP_PATTERN
from formloom.functions.helpers import SCHEMA_PREFIX, register_functions
from formloom.operators.catalog import DEFINITION_COLUMNS
from formloom.reports.staging import CATALOG_COLUMNS

# Rewrite JSON numbers in scientific notation as plain decimals, so that 1e3 is parsed as 1000.
_NORMALIZED_NUMBERS_SQL = r"""if(raw RLIKE r'[0-9][eE][-+]?[0-9]+\s*[,\]}]',
    array_join(transform(
        regexp_extract_all(raw, r'(?s)"(?:[^"\\]++|\\.)*+"|[-+.\w]++|.', 0),
        token -> if(token RLIKE r'^-?(0|[1-9]\d{0,99})(\.\d+)?[eE][-+]?0*\d\d?\z',
            regexp_replace(format_number(double(token) + 0D, 340), r',|\.?0+\z', ''), token)), ''),
    raw)"""

# The checksum is the second array element only if raw is exactly one JSON value.
_BODY_SQL = f"try_parse_json(concat('[', {_NORMALIZED_NUMBERS_SQL}, ',', string(xxhash64(raw)), ']'))"

# Version sort order: false, true, numbers in numeric order, strings, objects, arrays, null.
_MAGNITUDE_SQL = """concat(
    lpad(length(substring_index(replace(version, '-'), '.', 1)), 3, '0'), replace(version, '-'))"""
_VERSION_KEY_SQL = f"""CASE left(coalesce(version, 'null'), 1)
    WHEN 'f' THEN '0'
    WHEN 't' THEN '1'
    WHEN '-' THEN concat('2', translate({_MAGNITUDE_SQL}, '0123456789', '9876543210'), '~')
    WHEN '"' THEN concat('4', get_json_object(version, '$'))
    WHEN '{{' THEN concat('5', version)
    WHEN '[' THEN concat('6', version)
    WHEN 'n' THEN '7'
    ELSE concat('3', {_MAGNITUDE_SQL}) END"""


def _member_sql(name: str, data_type: str = "string") -> str:
    return f"""try_variant_get(body, '$[0]["{name}"]', '{data_type}')"""


def _member_json_sql(name: str) -> str:
    return f"nullif(to_json({_member_sql(name, 'variant')}), 'null')"


def _documents_cte(source_table: str, product: Product) -> str:
    update_date_sql = (
        f"regexp_substr({_member_sql('updateDate')}, r'{TIMESTAMP_PATTERN}')"
    )
    return f"""documents AS (
        SELECT * FROM (
            SELECT load_id, body,
                   {_member_sql(product.tenant_member)} AS tenant_id,
                   {_member_sql(product.id_member)} AS {product.id_column},
                   {_member_json_sql(product.version_member)} AS version,
                   try_cast({update_date_sql} AS timestamp_ntz) AS updated
            FROM {source_table} LATERAL VIEW explode(array({_BODY_SQL})) AS body
            WHERE try_variant_get(body, '$[1]', 'bigint') = xxhash64(raw))
        WHERE tenant_id != '' AND {product.id_column} != '')"""


def _current_documents_sql(database: str, product: Product) -> str:
    name = product.name
    return f"""SELECT tenant_id,
            sha2({product.id_column}, 256) AS {product.key_column},
            sha2(tenant_id, 256) AS tenant_key,
            {product.id_column},
            {_member_sql(f"{name}Number")} AS {name}_number,
            {_member_sql("projectId")} AS project_id,
            {_member_sql("projectNumber")} AS project_number,
            {_member_sql("projectTitle")} AS project_title,
            {_member_json_sql("adminTeamMembers")} AS admin_team_members,
            {_member_sql(f"{name}LegacyNumber")} AS {name}_legacy_number,
            {_member_sql("reviewStatus")} AS review_status,
            {_member_json_sql("createdDate")} AS create_date,
            {_member_json_sql("updatedDate")} AS update_date,
            {_member_sql("createdUser")} AS create_user,
            {_member_sql("updatedUser")} AS update_user,
            {_member_sql("statusName")} AS status_name,
            {_member_sql("statusKey")} AS status_key,
            {_member_json_sql(product.form_member)} AS form_elements_json,
            {database}.sqlize_tenant_id(tenant_id) AS sqlized_tenant_id
        FROM (
            SELECT *, row_number() OVER (
                PARTITION BY {", ".join(product.identity)}
                ORDER BY {_VERSION_KEY_SQL} DESC, updated DESC, load_id DESC) AS place
            FROM documents)
        WHERE place = 1"""


def _field_catalog_sql(database: str, product: Product) -> str:
    element_fields_ddl = (
        f"type:string,`{product.lookup_member}`:string,columnHeader:string,id:string,"
        "extraSettings:struct<multi:string>"
    )
    is_multi_sql = (
        f"try_cast(regexp_substr(settings.multi, r'{BOOLEAN_PATTERN}') AS boolean)"
    )
    return f"""SELECT {", ".join(CATALOG_COLUMNS)}
        FROM (
            SELECT *, row_number() OVER (
                PARTITION BY sqlized_tenant_id, sqlized_id
                ORDER BY max_timestamp DESC NULLS FIRST,
                         {", ".join(f"{column} NULLS LAST" for column in DEFINITION_COLUMNS)}) AS place
            FROM (
                SELECT *, {database}.sqlize_tenant_id(tenant_id) AS sqlized_tenant_id,
                       {database}.sqlize_column(id) AS sqlized_id
                FROM (
                    SELECT tenant_id, data_type, lookup_type, comment, id,
                           coalesce({is_multi_sql}, false) AS multiple_values,
                           max(updated) AS max_timestamp
                    FROM documents
                    LATERAL VIEW inline({_member_sql(product.form_member, f"array<struct<{element_fields_ddl}>>")})
                        AS data_type, lookup_type, comment, id, settings
                    WHERE id IS NOT NULL
                    GROUP BY ALL)))
        WHERE place = 1"""


def _tenants_sql(database: str, _: Product) -> str:
    return f"""SELECT tenant_id,
            {database}.sqlize_tenant_id(tenant_id) AS sqlized_tenant_id,
            upper('{SCHEMA_PREFIX}' || {database}.sqlize_tenant_id(tenant_id)) AS tenant_schema
        FROM (SELECT DISTINCT tenant_id FROM documents)"""


_VIEWS = {
    "stg_documents": _current_documents_sql,
    "stg_field_catalog": _field_catalog_sql,
    "stg_tenants": _tenants_sql,
}


def install_staging_layer(
    spark: SparkSession, source_table: str, database: str, product: Product = AWARD
) -> None:
    """Install the four helpers and three views over the raw ``source_table`` in a database.

    The views are not materialized, so they reflect ``source_table`` at query time. Reinstalling
    updates the definitions in place.
    """
    register_functions(spark, database)
    for view, build_query in _VIEWS.items():
        command = (
            "ALTER" if spark.catalog.tableExists(f"{database}.{view}") else "CREATE"
        )
        definition = f"WITH {_documents_cte(source_table, product)} {build_query(database, product)}"
        spark.sql(f"{command} VIEW {database}.{view} AS {definition}")
