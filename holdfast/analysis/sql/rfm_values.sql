-- A started month does not count as a whole one, so a mid-month date before the cut-off loses one.
SELECT customer_id,
    date_diff('month', max(activity_month), DATE '2025-12-01')
        - (max(activity_month) < DATE '2025-12-01' AND day(max(activity_month)) > 1)::INTEGER AS recency_months,
    sum(transaction_count)::BIGINT AS frequency,
    sum(total_spend)::DECIMAL(28, 2) AS monetary
FROM monthly_activity
GROUP BY customer_id
