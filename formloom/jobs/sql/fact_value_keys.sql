SELECT
    tenant_schema,
    award_id,
    sqlized_id AS field,
    sha256(award_id) AS award_key,
    sha256(tenant_id) AS tenant_key,
    sha256(concat(tenant_id, award_id) || as_text) AS value_group_key,
    sha256(concat(tenant_id, award_id, sqlized_id)) AS name_group_key
FROM cells
WHERE is_bridge
