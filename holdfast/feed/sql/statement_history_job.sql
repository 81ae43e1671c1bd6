-- uses: parsed_feed
WITH versions AS (
    SELECT DISTINCT * RENAME (posted_at AS valid_from) FROM monthly_activity
    UNION ALL BY NAME
    SELECT DISTINCT * RENAME (sent_at AS valid_from) FROM parsed_feed WHERE reject_reason IS NULL
)
SELECT statement_id, (row_number() OVER in_order)::INT AS version, feed_id, customer_id, activity_month, total_spend,
    transaction_count, rewards_redeemed_flag, customer_support_calls, late_payment_flag,
    coalesce(voided_flag, 0) AS is_void, valid_from, lead(valid_from) OVER in_order AS valid_to
FROM versions
WINDOW in_order AS (PARTITION BY statement_id ORDER BY feed_id IS NOT NULL, valid_from, feed_id)
