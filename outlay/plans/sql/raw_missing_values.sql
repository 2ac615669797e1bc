WITH audit_raw_contracts AS ({audit_raw_contracts})
SELECT column_name, null_count, blank_count, null_pct FROM audit_raw_contracts WHERE null_count + blank_count > 0
