-- uses: known_outcomes
WITH visible AS (
    SELECT *, row_number() OVER (
        PARTITION BY snapshot_month, customer_id ORDER BY activity_month DESC, statement_id DESC
    ) AS age
    FROM (SELECT *, make_date(2025, unnest(range(1, 10)), 1) AS snapshot_month FROM monthly_activity)
    WHERE activity_month <= last_day(snapshot_month)
    QUALIFY age <= 6
)
SELECT snapshot_month, customer_id,
    avg(total_spend) AS avg_spend_last_6m,
    sum(total_spend)::DOUBLE AS total_spend_last_6m,
    avg(transaction_count) AS avg_txn_count_last_6m,
    sum(customer_support_calls)::BIGINT AS total_support_calls_last_6m,
    sum(rewards_redeemed_flag)::BIGINT AS rewards_redemptions_last_6m,
    sum(late_payment_flag)::BIGINT AS late_payments_last_6m,
    count(*) AS months_of_data_available,
    coalesce(
        avg(total_spend) FILTER (age <= 3) / nullif(greatest(avg(total_spend) FILTER (age > 3), 0), 0), 1
    ) AS spend_trend_ratio,
    coalesce(
        avg(transaction_count) FILTER (age <= 3)
            / nullif(greatest(avg(transaction_count) FILTER (age > 3), 0), 0), 1
    ) AS txn_trend_ratio,
    coalesce(avg(total_spend) FILTER (age <= 3), 0) AS avg_spend_recent_3m,
    ((left_in <= snapshot_month + INTERVAL 3 MONTH) IS TRUE)::INTEGER AS leaves_in_3m
FROM visible JOIN known_outcomes USING (customer_id)
WHERE left_in IS NULL OR left_in > snapshot_month
GROUP BY snapshot_month, customer_id, left_in
