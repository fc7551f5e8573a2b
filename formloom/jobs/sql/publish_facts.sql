WITH fact_columns AS (
    SELECT
        tenant_schema,
        sqlized_id,
        15 + row_number() OVER (PARTITION BY tenant_schema ORDER BY NOT is_bridge, sqlized_id) AS place,
        nullif(comment, '') AS comment
    FROM model_fields
)
SELECT
    tenant_schema,
    sha256(award_id) AS award_key,
    place::INTEGER AS position,
    sqlized_id || if(is_bridge, '_group_key', '') AS column_name,
    comment,
    if(is_bridge, sha256(concat(tenant_id, award_id, sqlized_id)), shown) AS value
FROM cells JOIN fact_columns USING (tenant_schema, sqlized_id)
