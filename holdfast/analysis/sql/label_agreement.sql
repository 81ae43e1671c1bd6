SELECT coalesce(c.customer_id, l.customer_id) AS customer_id,
    c.is_churned AS customer_flag, l.is_churned AS label_flag, l.churn_month,
    CASE
        WHEN c.customer_id IS NULL THEN 'no_customer'
        WHEN l.customer_id IS NULL THEN 'no_label'
        WHEN customer_flag IS NULL OR label_flag IS NULL THEN 'null_flag'
        WHEN customer_flag <> label_flag THEN 'flags_differ'
        WHEN label_flag = 1 AND churn_month IS NULL THEN 'month_missing'
        WHEN label_flag = 0 AND churn_month IS NOT NULL THEN 'month_unexpected'
    END AS issue
FROM customers c FULL JOIN churn_labels l ON c.customer_id = l.customer_id
WHERE issue IS NOT NULL
