SELECT count(*) AS row_count FROM monthly_activity
