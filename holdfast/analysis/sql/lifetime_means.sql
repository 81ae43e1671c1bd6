SELECT customer_id, avg(total_spend) AS avg_spend, avg(transaction_count) AS avg_transactions,
    avg(late_payment_flag) AS late_payment_rate
FROM monthly_activity
GROUP BY customer_id
