-- The ids that the sample names are counted exactly, so the estimate equals the true count.
SELECT table_name, customer_id, count(*) AS estimated_rows,
    sum(count(*)) OVER (PARTITION BY table_name)::BIGINT AS total_rows
FROM (
    SELECT 'monthly_activity' AS table_name, customer_id FROM monthly_activity
    UNION ALL SELECT 'support_tickets', customer_id FROM support_tickets
)
WHERE customer_id IS NOT NULL
GROUP BY table_name, customer_id
QUALIFY estimated_rows * 500 >= total_rows
