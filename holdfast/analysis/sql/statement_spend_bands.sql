SELECT statement_id, customer_id, total_spend,
    CASE
        WHEN total_spend IS NULL THEN 'unknown'
        WHEN total_spend >= 500 THEN 'regular'
        WHEN total_spend > 0 THEN 'light'
        WHEN total_spend = 0 THEN 'idle'
        ELSE 'refund'
    END AS spend_band
FROM monthly_activity
