WITH steps AS (
    SELECT *, lag(load_id) OVER (PARTITION BY award_id ORDER BY rank) AS previous
    FROM versions
    QUALIFY previous IS NOT NULL
),
compared AS (
    SELECT
        award_id,
        s.load_id,
        saved_at AS changed_at,
        body ->> 'updatedUser' AS changed_by,
        id AS form_id,
        max(answer) FILTER (side = previous) AS old_answer,
        max(answer) FILTER (side <> previous) AS new_answer
    FROM (SELECT *, unnest([previous, load_id]) AS side FROM steps) AS s
    JOIN answers ON answers.load_id = side
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN old_answer IS NULL THEN 'set' WHEN new_answer IS NULL THEN 'cleared' ELSE 'changed' END
        AS change
FROM compared
WHERE old_answer IS DISTINCT FROM new_answer
