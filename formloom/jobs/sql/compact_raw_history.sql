WITH carriers AS (
    SELECT first(load_id ORDER BY update_date DESC NULLS LAST, load_id DESC)
    FROM documents JOIN elements USING (load_id)
    GROUP BY tenant_id, data_type, lookup_type, comment, id, multiple_values
)
SELECT
    load_id,
    tenant_id,
    award_id,
    CASE
        WHEN rank = max(rank) OVER (PARTITION BY tenant_id, award_id) THEN 'latest'
        WHEN load_id IN (FROM carriers) THEN 'definition'
        ELSE 'archived'
    END AS fate
FROM documents
