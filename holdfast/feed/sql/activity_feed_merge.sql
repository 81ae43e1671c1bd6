-- uses: winning_versions
SELECT DISTINCT * FROM monthly_activity ANTI JOIN winning_versions USING (statement_id)
UNION ALL
SELECT statement_id, customer_id, activity_month, total_spend, transaction_count, rewards_redeemed_flag,
    customer_support_calls, late_payment_flag, sent_at
FROM winning_versions
WHERE voided_flag IS DISTINCT FROM 1
