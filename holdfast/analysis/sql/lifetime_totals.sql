SELECT customer_id,
    sum(total_spend)::DECIMAL(28, 2) AS spend,
    sum(transaction_count)::BIGINT AS transactions,
    sum(customer_support_calls)::BIGINT AS support_calls
FROM monthly_activity
GROUP BY customer_id
