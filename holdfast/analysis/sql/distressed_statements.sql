SELECT * EXCLUDE (posted_at)
FROM monthly_activity
WHERE late_payment_flag = 1 AND customer_support_calls > 0 AND total_spend <= 500
