WITH states AS (
    SELECT home_state, count(*) AS n, sum(is_churned)::BIGINT AS churned, avg(is_churned) AS rate,
        sum(sum(is_churned)) OVER () / sum(count(*)) OVER () AS overall, 1.96::DOUBLE AS z
    FROM customers WHERE is_churned IN (0, 1) GROUP BY home_state
), intervals AS (
    SELECT *,
        (rate + z * z / (2 * n)) / (1 + z * z / n) AS centre,
        z * sqrt(rate * (1 - rate) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS margin
    FROM states
)
SELECT home_state, n AS customers, churned, rate AS churn_rate,
    centre - margin AS lower_bound,
    centre + margin AS upper_bound,
    CASE WHEN lower_bound > overall THEN 'above' WHEN upper_bound < overall THEN 'below' ELSE 'in line' END
        AS versus_portfolio
FROM intervals
