-- uses: ranked_statements
SELECT customer_id, month_rank::INTEGER AS month_rank, statement_id, activity_month, total_spend,
    transaction_count, rewards_redeemed_flag, customer_support_calls, late_payment_flag
FROM ranked_statements
WHERE month_rank <= 6
