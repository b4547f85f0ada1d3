SELECT * FROM stg_pull_requests
