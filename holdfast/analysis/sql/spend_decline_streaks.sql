-- uses: lagged_statements
SELECT customer_id,
    first(statement_id ORDER BY place) AS first_statement_id,
    first(activity_month ORDER BY place) AS start_month,
    last(activity_month ORDER BY place) AS end_month,
    count(*) AS streak_rows,
    max(total_spend) AS start_spend,
    min(total_spend) AS end_spend
FROM (
    SELECT *, sum(if(total_spend < spend_1_month_ago, 0, 1))
        OVER (PARTITION BY customer_id ORDER BY place ROWS UNBOUNDED PRECEDING) AS run
    FROM lagged_statements
)
GROUP BY customer_id, run
HAVING count(*) >= 3
