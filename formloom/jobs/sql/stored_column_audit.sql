WITH wanted AS (
    SELECT
        tenant_schema AS table_schema,
        upper(sqlized_id) AS column_name,
        upper(f.column_type) AS wanted_type,
        coalesce(comment, '') AS header,
        count(shown) AS filled_cells
    FROM model_fields AS f LEFT JOIN cells USING (tenant_schema, sqlized_id)
    GROUP BY ALL
)
SELECT
    table_schema,
    column_name,
    data_type AS stored_type,
    wanted_type IS NULL AS obsolete,
    wanted_type,
    data_type <> wanted_type AS type_drift,
    coalesce(column_comment, '') <> header AS comment_drift,
    filled_cells
FROM wide_columns LEFT JOIN wanted USING (table_schema, column_name)
WHERE column_name NOT IN (SELECT upper(word) FROM common_columns)
