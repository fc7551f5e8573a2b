SELECT
    *,
    'analytics_' || sqlized_tenant_id AS tenant_schema,
    EXISTS (
        FROM wide_columns
        WHERE table_schema = upper('analytics_' || sqlized_tenant_id)
            AND column_name = upper(sqlized_id)
    ) AS has_column
FROM catalog
