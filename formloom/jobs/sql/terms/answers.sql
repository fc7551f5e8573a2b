-- Form elements, and each document's answers read as every type.
entries AS (
    SELECT
        load_id,
        unnest(body -> '$.formElements[*]') AS entry,
        generate_subscripts(body -> '$.formElements[*]', 1)::INTEGER - 1 AS position
    FROM documents
),
elements AS (
    SELECT
        load_id,
        position,
        entry ->> 'id' AS id,
        entry ->> 'type' AS data_type,
        entry ->> 'lookupType' AS lookup_type,
        entry ->> 'columnHeader' AS comment,
        coalesce(
            lower(trim(entry ->> '$.extraSettings.multi', ' ')) IN ('true', 't', 'yes', 'y', '1'),
            false
        ) AS multiple_values,
        nullif(
            regexp_replace(json_normalize(entry -> 'answer'), '("(?:[^"\\]|\\.)*")|\.0\b', '\1', 'g'),
            'null'
        ) AS answer
    FROM entries
    WHERE (entry ->> 'id') IS NOT NULL
),
answers AS (
    SELECT
        load_id,
        id,
        answer,
        CASE WHEN answer[1] = '"' THEN answer::JSON ->> '$' ELSE answer END AS as_text,
        try_cast(regexp_extract(as_text, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DECIMAL(38, 0)) AS as_number,
        try_cast(
            regexp_extract(
                as_text,
                '^ *(\d{4}-\d\d-\d\d)([T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)? *$',
                1
            ) AS DATE
        ) AS as_date,
        CASE
            WHEN lower(trim(as_text, ' ')) IN ('true', 't', 'yes', 'y', '1') THEN true
            WHEN lower(trim(as_text, ' ')) IN ('false', 'f', 'no', 'n', '0') THEN false
        END AS as_boolean
    FROM elements
    WHERE answer IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY load_id, id
        ORDER BY
            coalesce(list_position(['f', 't', '0', '"', '{', '['], answer[1]), 3) DESC,
            try_cast(answer AS DOUBLE) DESC,
            as_text DESC
    )
),
amounts AS (
    SELECT load_id, as_number AS amount FROM answers WHERE id = 'total-amount'
),
listed AS (
    SELECT load_id, id, if(answer[1] = '[', answer, '[' || answer || ']')::JSON -> '$[*]' AS list
    FROM answers
),
items AS (
    SELECT *, item ->> '$' AS item_text, item ->> '$.id' AS reference
    FROM (
        SELECT load_id, id, unnest(list) AS item, generate_subscripts(list, 1)::INTEGER - 1 AS position
        FROM listed
    )
    WHERE json_type(item) <> 'NULL'
)
