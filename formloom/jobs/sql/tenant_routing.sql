SELECT
    load_id, tenant_id, award_id, documents.sqlized_tenant_id,
    refusal IS NOT NULL AS held, sha256(raw) AS raw_hash
FROM documents JOIN tenants USING (tenant_id)
