SELECT
    tenant_schema,
    sqlized_id,
    id,
    sqlized_id || if(is_bridge, '_group_key', '') AS fact_column,
    if(is_bridge, lower('brdg_award_' || sqlized_id), NULL) AS bridge_table,
    column_type,
    comment AS label,
    concat('''', replace(replace(comment, '\', '\\'), '''', '\'''), '''') AS quoted_label
FROM model_fields
