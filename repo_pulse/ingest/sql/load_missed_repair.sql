SELECT entity, repo_id, record_id, item_date FROM load_missed_records
