WITH awards AS (
    SELECT
        tenant_id,
        max(year(as_date)::INTEGER) FILTER (id = 'start') AS start_year,
        max(as_text) FILTER (id = 'activity type') AS activity_type,
        max(as_boolean) FILTER (id = 'cost.share') AS shares_cost,
        max(as_number) FILTER (id = 'total-amount') AS amount
    FROM current_documents LEFT JOIN answers USING (load_id)
    GROUP BY tenant_id, load_id
)
SELECT
    3 - bit_count(grouping(tenant_id, start_year, activity_type))::INTEGER AS level,
    tenant_id,
    start_year,
    activity_type,
    count(*) AS awards,
    count(*) FILTER (shares_cost) AS cost_shared,
    sum(amount) AS total_amount
FROM awards
GROUP BY ROLLUP (tenant_id, start_year, activity_type)
HAVING count(*) > 0
