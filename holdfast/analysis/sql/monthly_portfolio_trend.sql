WITH monthly AS (
    SELECT is_churned, date_trunc('month', activity_month)::DATE AS month,
        count(DISTINCT customer_id) AS customers, sum(total_spend)::DECIMAL(28, 2) AS total_spend
    FROM monthly_activity JOIN churn_labels USING (customer_id)
    WHERE activity_month IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT later.*,
        ((later.total_spend - earlier.total_spend) * 100)::HUGEINT AS change,
        nullif((earlier.total_spend * 100)::HUGEINT, 0) AS base
    FROM monthly later LEFT JOIN monthly earlier
        ON earlier.is_churned IS NOT DISTINCT FROM later.is_churned
        AND earlier.month = later.month - INTERVAL 1 MONTH
)
SELECT * EXCLUDE (change, base),
    total_spend::DOUBLE / customers AS spend_per_customer,
    sign(change) * sign(base) * ((20000 * abs(change) + abs(base)) // (2 * abs(base))) / 100 AS mom_pct_change
FROM compared
