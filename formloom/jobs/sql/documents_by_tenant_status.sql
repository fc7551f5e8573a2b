WITH changes AS (
    SELECT DISTINCT *
    FROM tenant_history
    QUALIFY change_id = max(change_id) OVER (PARTITION BY tenant_id, changed_at)
)
SELECT
    d.tenant_id,
    date_trunc('month', saved_at)::DATE AS month,
    change_id IS NOT NULL AS covered,
    status,
    tier,
    count(*) AS documents,
    count(DISTINCT award_id) AS awards
FROM documents AS d
ASOF LEFT JOIN changes ON d.tenant_id = changes.tenant_id AND saved_at >= changed_at
GROUP BY ALL
