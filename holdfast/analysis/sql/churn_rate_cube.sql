SELECT grouping(card_type, home_state, age_band)::INTEGER AS rolled_up, card_type, home_state, age_band,
    count(*) AS total_customers,
    count(*) FILTER (is_churned = 1) AS churned_customers,
    (20000 * churned_customers + total_customers) // (2 * total_customers) / 100 AS churn_rate_pct
FROM (SELECT *, (floor(age / 10) * 10)::INTEGER AS age_band FROM customers)
GROUP BY CUBE (card_type, home_state, age_band)
HAVING count(*) > 0
