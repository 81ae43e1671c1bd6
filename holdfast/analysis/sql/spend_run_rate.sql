SELECT customer_id,
    (max(total_spend)::DECIMAL(19, 2) - min(total_spend))::DECIMAL(19, 2) AS spend_swing,
    avg(total_spend) * 12 AS annual_run_rate
FROM monthly_activity
GROUP BY customer_id
