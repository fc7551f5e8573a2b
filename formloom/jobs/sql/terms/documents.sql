-- Documents, their rank, and the current one and the versions of each award.
parsed AS (
    SELECT *, CASE WHEN json_valid(raw) THEN raw END::JSON AS body
    FROM (SELECT DISTINCT load_id, sender, loaded_at, raw FROM award_versions)
),
repeating_members AS (
    SELECT load_id
    FROM parsed, json_tree(body) AS node
    GROUP BY load_id, node.parent, node.key
    HAVING count(*) > 1
),
headers AS (
    SELECT
        *,
        body ->> 'tenantId' AS tenant_id,
        body ->> 'awardId' AS award_id,
        body ->> 'statusKey' AS status_key,
        left(replace(tenant_id, '-', '_'), 254) AS sqlized_tenant_id,
        upper('analytics_' || sqlized_tenant_id) AS tenant_schema,
        nullif((body -> 'modificationNumber')::VARCHAR, 'null') AS version,
        [
            try_cast(
                regexp_replace(written, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP
            ) FOR written IN [
                regexp_extract(
                    trim(body ->> name, ' '),
                    '^\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?$'
                ) FOR name IN ['createDate', 'updateDate']
            ]
        ] AS dates
    FROM parsed ANTI JOIN repeating_members USING (load_id)
),
documents AS (
    SELECT
        *,
        dates[1] AS create_date,
        dates[2] AS update_date,
        coalesce(dates[2], loaded_at) AS saved_at,
        row_number() OVER (
            PARTITION BY award_id
            ORDER BY
                CASE WHEN version IS NULL THEN 6
                    ELSE coalesce(list_position(['f', 't', '0', '"', '{', '['], version[1]) - 1, 2)
                END,
                try_cast(version AS DOUBLE),
                body ->> 'modificationNumber',
                dates[2] NULLS FIRST,
                load_id
        ) AS rank
    FROM headers
    WHERE tenant_id <> '' AND award_id <> ''
),
current_documents AS (
    SELECT * FROM documents QUALIFY rank = max(rank) OVER (PARTITION BY award_id)
),
versions AS (
    SELECT * FROM documents QUALIFY rank = max(rank) OVER (PARTITION BY award_id, version)
)
