SELECT customer_id,
    sum(if(late_payment_flag = 1, total_spend, 0))::DECIMAL(28, 2) AS spend_paid_late,
    sum(if(rewards_redeemed_flag = 1, total_spend, 0))::DECIMAL(28, 2) AS spend_with_rewards
FROM monthly_activity
GROUP BY customer_id
