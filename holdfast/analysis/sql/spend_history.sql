-- uses: lagged_statements
SELECT customer_id, statement_id, activity_month, total_spend, spend_1_month_ago, spend_2_months_ago
FROM lagged_statements
