SELECT * FROM tiered_activity WHERE audit_status IS NOT NULL OR level IN (1, 2)
