SELECT date_diff('month', activity_month, churn_month)::INTEGER AS months_before_churn,
    count(*) AS statements,
    count(DISTINCT customer_id) AS customers,
    avg(total_spend) AS avg_spend,
    avg(transaction_count) AS avg_transactions,
    avg(rewards_redeemed_flag) AS reward_rate,
    avg(customer_support_calls) AS avg_support_calls,
    avg(late_payment_flag) AS late_payment_rate
FROM monthly_activity JOIN churn_labels USING (customer_id)
WHERE is_churned = 1 AND months_before_churn BETWEEN 0 AND 5
GROUP BY 1
