SELECT
    load_id, position, tenant_id, sqlized_tenant_id, data_type, lookup_type, comment, id,
    sqlized_id, multiple_values
FROM documents JOIN elements USING (load_id) JOIN column_names USING (id)
