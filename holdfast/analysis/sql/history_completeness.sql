SELECT customer_id, count(*) AS statements, count(activity_month) AS dated, count(total_spend) AS with_spend
FROM monthly_activity
GROUP BY customer_id
