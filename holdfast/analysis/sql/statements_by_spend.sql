SELECT statement_id, customer_id, activity_month, total_spend
FROM monthly_activity
ORDER BY total_spend DESC NULLS LAST, statement_id
