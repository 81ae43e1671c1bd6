-- uses: latest_n_per_key
SELECT customer_id,
    sum(total_spend)::DOUBLE / count(total_spend) AS avg_spend_last_6m,
    sum(total_spend)::DOUBLE AS total_spend_last_6m,
    sum(transaction_count) / count(transaction_count) AS avg_txn_count_last_6m,
    sum(customer_support_calls)::BIGINT AS total_support_calls_last_6m,
    sum(rewards_redeemed_flag)::BIGINT AS rewards_redemptions_last_6m,
    sum(late_payment_flag)::BIGINT AS late_payments_last_6m,
    count(activity_month) AS months_of_data_available
FROM latest_n_per_key
GROUP BY customer_id
