-- Customers who stayed, and leavers whose month of leaving is known.
SELECT customer_id, CASE WHEN is_churned = 1 THEN date_trunc('month', churn_month)::DATE END AS left_in
FROM churn_labels
WHERE is_churned = 0 OR (is_churned = 1 AND churn_month IS NOT NULL)
