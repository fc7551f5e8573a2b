SELECT
    sqlized_id AS field,
    item_text AS value,
    count(*) AS estimated_count,
    (sum(count(*)) OVER (PARTITION BY sqlized_id))::BIGINT AS total_items
FROM cells JOIN items USING (load_id, id)
WHERE is_bridge
GROUP BY sqlized_id, item_text
QUALIFY 100 * estimated_count >= total_items
