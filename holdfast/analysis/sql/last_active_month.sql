SELECT customer_id, max(activity_month) AS last_active_month FROM monthly_activity GROUP BY ALL
