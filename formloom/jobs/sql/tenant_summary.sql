SELECT
    sqlized_tenant_id,
    count(*) AS field_count,
    count(*) FILTER (is_bridge) AS bridge_count,
    count(*) FILTER (column_name IS NULL) AS missing_count,
    string_agg(sqlized_id ORDER BY sqlized_id) AS fields,
    coalesce(string_agg(sqlized_id ORDER BY sqlized_id) FILTER (is_bridge), '') AS bridges,
    coalesce(string_agg(sqlized_id ORDER BY sqlized_id) FILTER (column_name IS NULL), '') AS missing
FROM typed_fields
LEFT JOIN wide_columns ON table_schema = tenant_schema AND column_name = upper(sqlized_id)
GROUP BY sqlized_tenant_id
