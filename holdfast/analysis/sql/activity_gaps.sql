WITH present AS (
    SELECT DISTINCT customer_id, date_trunc('month', activity_month) AS month
    FROM monthly_activity WHERE activity_month IS NOT NULL
), steps AS (
    SELECT *, lead(month) OVER (PARTITION BY customer_id ORDER BY month) AS next_month FROM present
)
SELECT customer_id,
    (month + INTERVAL 1 MONTH)::DATE AS gap_start,
    (next_month - INTERVAL 1 MONTH)::DATE AS gap_end,
    (date_diff('month', month, next_month) - 1)::INTEGER AS months_missing
FROM steps
WHERE months_missing >= 1
