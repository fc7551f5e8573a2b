WITH numbered AS (
    SELECT *, if(whole <= 1e15, whole, NULL) AS number
    FROM (SELECT *, try_cast(regexp_extract(version, '^\d+(\.0)?$') AS BIGINT) AS whole FROM documents)
),
marked AS (
    SELECT
        *,
        count(DISTINCT raw) OVER (PARTITION BY award_id, number) > 1 AS conflicting,
        EXISTS (
            FROM numbered AS other
            WHERE other.award_id = n.award_id
                AND other.number > n.number
                AND other.loaded_at < n.loaded_at
        ) AS overtaken
    FROM numbered AS n
)
SELECT
    award_id,
    count(*) AS documents,
    count(*) - count(number) AS unnumbered,
    count(*) - count(DISTINCT raw) AS resent,
    max(number) AS max_version,
    coalesce(max(number) - min(number) + 1 - count(DISTINCT number), 0) AS missing,
    count(DISTINCT number) FILTER (conflicting) AS conflicts,
    count(*) FILTER (overtaken) AS out_of_order
FROM marked
GROUP BY award_id
