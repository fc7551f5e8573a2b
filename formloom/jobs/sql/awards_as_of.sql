WITH states AS (
    SELECT
        award_id,
        arg_max(state, rank) AS actual,
        arg_max(state, rank) FILTER (loaded_at < '2024-01-01') AS known
    FROM (
        SELECT *, struct_pack(load_id, tenant_id, status_key, amount) AS state
        FROM documents LEFT JOIN amounts USING (load_id)
        WHERE saved_at < '2024-01-01'
    )
    GROUP BY award_id
)
SELECT
    award_id,
    actual.*,
    known.load_id AS known_load_id,
    known.status_key AS known_status_key,
    known.amount AS known_amount,
    known IS NULL
        OR known.status_key IS DISTINCT FROM actual.status_key
        OR known.amount IS DISTINCT FROM actual.amount AS restated
FROM states
