-- uses: declining_spend
WITH leads AS (
    SELECT date_diff('month', min(activity_month), churn_month)::INTEGER AS lead_months,
        count(*) OVER () AS leavers
    FROM churn_labels l LEFT JOIN declining_spend d
        ON d.customer_id = l.customer_id AND declining_3_months_flag = 1 AND activity_month <= last_day(churn_month)
    WHERE is_churned = 1 AND churn_month IS NOT NULL
    GROUP BY l.customer_id, churn_month
)
SELECT lead_months, count(*) AS customers, (20000 * count(*) + leavers) // (2 * leavers) / 100 AS pct
FROM leads
GROUP BY lead_months, leavers
