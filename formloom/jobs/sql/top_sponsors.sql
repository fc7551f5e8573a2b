WITH totals AS (
    SELECT tenant_id, reference AS sponsor_id, count(*) AS awards, sum(amount) AS total_amount
    FROM current_documents
    JOIN amounts USING (load_id)
    JOIN (SELECT DISTINCT load_id, reference FROM items WHERE id = 'Sponsor') USING (load_id)
    WHERE amount IS NOT NULL AND reference IS NOT NULL
    GROUP BY ALL
)
SELECT
    tenant_id,
    (row_number() OVER (PARTITION BY tenant_id ORDER BY total_amount DESC, sponsor_id))::INTEGER AS place,
    sponsor_id, sponsor_name, sponsor_kind, awards, total_amount
FROM totals LEFT JOIN sponsors USING (sponsor_id)
QUALIFY place <= 10
