SELECT statement_id, customer_id, activity_month,
    lag(total_spend, 2) OVER history AS spend_2_months_ago,
    lag(total_spend, 1) OVER history AS spend_1_month_ago,
    total_spend AS spend_this_month
FROM (SELECT DISTINCT * FROM monthly_activity WHERE activity_month IS NOT NULL)
WINDOW history AS (PARTITION BY customer_id ORDER BY activity_month, statement_id)
QUALIFY spend_this_month < spend_1_month_ago AND spend_1_month_ago < spend_2_months_ago
