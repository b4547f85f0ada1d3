SELECT * FROM issue_counts_by_month
