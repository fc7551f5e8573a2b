SELECT
    d.tenant_id,
    award_id,
    id AS form_id,
    reference,
    CASE
        WHEN reference IS NULL THEN 'no_reference'
        WHEN coalesce(sponsor_id, unit_id) IS NULL THEN 'unknown'
        ELSE 'other_tenant'
    END AS problem,
    count(*) AS item_count
FROM current_documents AS d
JOIN items USING (load_id)
LEFT JOIN sponsors ON id = 'Sponsor' AND sponsor_id = reference
LEFT JOIN org_units AS u ON id = 'Admin unit' AND unit_id = reference
WHERE id IN ('Sponsor', 'Admin unit')
    AND sponsor_id IS NULL
    AND u.tenant_id IS DISTINCT FROM d.tenant_id
GROUP BY ALL
