SELECT sqlized_tenant_id, sqlized_id, data_type, column_type, is_bridge, bridge_reason
FROM typed_fields
