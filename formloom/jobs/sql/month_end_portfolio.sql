WITH states AS (
    SELECT month::DATE AS month, tenant_id, status_key, load_id
    FROM generate_series(DATE '2022-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) AS months (month)
    JOIN documents ON saved_at < month + INTERVAL 1 MONTH
    QUALIFY rank = max(rank) OVER (PARTITION BY months.month, award_id)
)
SELECT month, tenant_id, status_key, count(*) AS awards, sum(amount) AS total_amount
FROM states LEFT JOIN amounts USING (load_id)
GROUP BY ALL
