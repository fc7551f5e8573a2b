SELECT
    tenant_id,
    award_id,
    load_id,
    version,
    update_date,
    count(*) OVER own AS documents,
    count(DISTINCT tenant_id) OVER (PARTITION BY award_id) AS tenants,
    rank = max(rank) OVER (PARTITION BY award_id) AS is_current
FROM documents
WINDOW own AS (PARTITION BY tenant_id, award_id)
QUALIFY rank = max(rank) OVER own
