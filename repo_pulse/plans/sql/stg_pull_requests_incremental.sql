SELECT stg_pull_requests.*, loaded_at, first_loaded_at
FROM stg_pull_requests JOIN current_records USING (record_id)
WHERE entity = 'pull_requests'
