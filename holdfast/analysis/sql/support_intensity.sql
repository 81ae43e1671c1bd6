SELECT customer_id,
    if(sum(transaction_count) > 0, sum(customer_support_calls) / sum(transaction_count), 0)
        AS calls_per_transaction
FROM monthly_activity
GROUP BY customer_id
