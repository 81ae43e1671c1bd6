SELECT statement_id, customer_id, total_spend::DOUBLE / nullif(transaction_count, 0) AS spend_per_transaction
FROM monthly_activity
