-- Every statement with its place in the customer's history and the two amounts before it.
SELECT *,
    row_number() OVER history AS place,
    lag(total_spend, 1) OVER history AS spend_1_month_ago,
    lag(total_spend, 2) OVER history AS spend_2_months_ago
FROM monthly_activity
WINDOW history AS (PARTITION BY customer_id ORDER BY activity_month NULLS FIRST, statement_id)
