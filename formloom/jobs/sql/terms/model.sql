-- The field catalog, and the tenants, fields, rows and cells of the model.
tenants AS (
    SELECT
        *,
        CASE
            WHEN NOT regexp_full_match(tenant_id, '[A-Za-z0-9_-]{1,200}') THEN 'bad_name'
            WHEN count(*) OVER (PARTITION BY tenant_schema) > 1 THEN 'collision'
        END AS refusal
    FROM (SELECT DISTINCT tenant_id, sqlized_tenant_id, tenant_schema FROM documents)
),
column_names AS (
    SELECT
        id,
        left(
            if(plain = '' OR plain[1] BETWEEN '0' AND '9' OR upper(plain) IN (FROM reserved), '_', '')
                || plain,
            250
        ) AS sqlized_id
    FROM (SELECT DISTINCT id, regexp_replace(id, '[^A-Za-z0-9]+', '_', 'g') AS plain FROM elements)
),
definitions AS (
    SELECT
        tenant_id, sqlized_tenant_id, data_type, lookup_type, comment, id, sqlized_id,
        multiple_values, max(update_date) AS max_timestamp
    FROM documents JOIN elements USING (load_id) JOIN column_names USING (id)
    GROUP BY ALL
),
catalog AS (
    SELECT *
    FROM definitions
    QUALIFY 1 = row_number() OVER (
        PARTITION BY sqlized_tenant_id, sqlized_id
        ORDER BY max_timestamp DESC NULLS FIRST, tenant_id, data_type NULLS LAST,
            lookup_type NULLS LAST, comment NULLS LAST, id, multiple_values
    )
),
fields AS (
    SELECT
        catalog.*,
        tenant_schema,
        refusal,
        CASE
            WHEN lookup_type <> '' THEN 'lookup'
            WHEN multiple_values THEN 'multi'
            WHEN sqlized_id IN (FROM standard_bridges) THEN 'standard'
        END AS bridge_reason
    FROM catalog JOIN tenants USING (tenant_id)
),
typed_fields AS (
    SELECT
        *,
        bridge_reason IS NOT NULL AS is_bridge,
        CASE
            WHEN is_bridge OR data_type = 'researchTeam' THEN 'variant'
            WHEN data_type IN ('one', 'number') THEN 'number'
            WHEN data_type IN ('date', 'boolean') THEN data_type
            ELSE 'varchar'
        END AS column_type
    FROM fields
),
model_fields AS (
    SELECT *
    FROM typed_fields
    WHERE refusal IS NULL AND lower(sqlized_id) NOT IN (FROM common_columns)
    QUALIFY count(*) OVER (PARTITION BY tenant_id, lower(sqlized_id)) = 1
),
cells AS (
    SELECT
        tenant_id, d.tenant_schema, award_id, status_key, load_id, id, sqlized_id, column_type,
        is_bridge, answer, as_text, as_number, as_date, as_boolean,
        CASE column_type
            WHEN 'varchar' THEN as_text
            WHEN 'number' THEN as_number::VARCHAR
            WHEN 'date' THEN as_date::VARCHAR
            WHEN 'boolean' THEN as_boolean::VARCHAR
            ELSE answer
        END AS shown
    FROM current_documents AS d
    SEMI JOIN elements USING (load_id)
    JOIN model_fields USING (tenant_id)
    LEFT JOIN answers USING (load_id, id)
),
wide_columns AS (
    SELECT * FROM warehouse_columns WHERE table_name = 'INTER_FACT_AWARD'
)
