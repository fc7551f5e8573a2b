SELECT
    sqlized_tenant_id,
    id,
    sqlized_id,
    count(*) OVER same > 1 AS same_name,
    count(*) OVER alike > count(*) OVER same AS case_clash,
    lower(sqlized_id) IN (FROM common_columns) AS common_clash,
    count(DISTINCT load_id) AS documents
FROM documents JOIN elements USING (load_id) JOIN column_names USING (id)
GROUP BY sqlized_tenant_id, id, sqlized_id
WINDOW
    same AS (PARTITION BY sqlized_tenant_id, sqlized_id),
    alike AS (PARTITION BY sqlized_tenant_id, lower(sqlized_id))
QUALIFY same_name OR case_clash OR lower(sqlized_id) IN (FROM common_columns)
