WITH steps AS (
    SELECT
        award_id, load_id, tenant_id, status_key, amount,
        row_number() OVER history AS step,
        count(*) OVER (PARTITION BY award_id) AS steps,
        max(saved_at) OVER history AS valid_from
    FROM versions LEFT JOIN amounts USING (load_id)
    WINDOW history AS (PARTITION BY award_id ORDER BY rank)
    QUALIFY (tenant_id, status_key, amount)
        IS DISTINCT FROM lag((tenant_id, status_key, amount)) OVER history
)
SELECT
    award_id,
    (row_number() OVER periods)::INTEGER AS period,
    load_id, tenant_id, status_key, amount,
    coalesce(lead(step) OVER periods, steps + 1) - step AS versions,
    valid_from,
    lead(valid_from) OVER periods AS valid_to
FROM steps
WINDOW periods AS (PARTITION BY award_id ORDER BY step)
