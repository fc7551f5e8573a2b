SELECT
    tenant_id,
    tenant_schema,
    CASE
        WHEN refusal IS NOT NULL THEN refusal
        WHEN tenant_id NOT IN (SELECT tenant_id FROM definitions) THEN 'no_fields'
        WHEN tenant_schema NOT IN (SELECT schema_name FROM warehouse_schemas) THEN 'create_schema'
        WHEN tenant_schema NOT IN (SELECT table_schema FROM wide_columns) THEN 'create_table'
        ELSE 'none'
    END AS action
FROM tenants
