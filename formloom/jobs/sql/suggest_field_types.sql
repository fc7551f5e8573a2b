SELECT
    tenant_schema,
    sqlized_id,
    count(*) AS samples,
    count(cells.as_number) AS as_number,
    count(cells.as_date) AS as_date,
    count(cells.as_boolean) AS as_boolean,
    count(*) FILTER (answer[1] IN ('[', '{')) AS as_structure,
    CASE
        WHEN 100 * count(cells.as_number) >= 95 * samples THEN 'number'
        WHEN 100 * count(cells.as_date) >= 95 * samples THEN 'date'
        WHEN 100 * count(cells.as_boolean) >= 95 * samples THEN 'boolean'
        WHEN 100 * as_structure >= 95 * samples THEN 'variant'
        ELSE 'varchar'
    END AS suggestion
FROM cells
WHERE column_type = 'varchar' AND trim(as_text, ' ') <> ''
GROUP BY tenant_schema, sqlized_id
