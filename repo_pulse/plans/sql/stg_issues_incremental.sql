SELECT stg_issues.*, loaded_at
FROM stg_issues JOIN current_records USING (record_id)
WHERE entity = 'issues'
