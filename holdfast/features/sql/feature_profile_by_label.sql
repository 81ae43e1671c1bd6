-- uses: feature_table
-- A mean of whole numbers that lies on a half has three decimal places, so nine places keep it exact.
SELECT is_churned,
    round(avg(spend_trend_ratio), 3) AS avg_spend_trend_ratio,
    round(avg(txn_trend_ratio), 3) AS avg_txn_trend_ratio,
    round(avg(total_support_calls_last_6m)::DECIMAL(28, 9), 2)::DOUBLE AS avg_support_calls,
    round(avg(rewards_redemptions_last_6m)::DECIMAL(28, 9), 2)::DOUBLE AS avg_rewards_redemptions,
    round(avg(late_payments_last_6m)::DECIMAL(28, 9), 2)::DOUBLE AS avg_late_payments
FROM feature_table
GROUP BY is_churned
