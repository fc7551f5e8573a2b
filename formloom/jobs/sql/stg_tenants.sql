SELECT tenant_id, sqlized_tenant_id, tenant_schema FROM tenants
