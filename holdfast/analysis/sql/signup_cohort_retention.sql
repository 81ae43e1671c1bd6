-- uses: known_outcomes
WITH member_months AS (
    SELECT signup_date, left_in, make_date(2025, unnest(range(1, 13)), 1) AS month
    FROM customers JOIN known_outcomes USING (customer_id)
    WHERE signup_date IS NOT NULL
), exposure AS (
    SELECT *, signup_date <= last_day(month) AND coalesce(left_in >= month, true) AS exposed FROM member_months
), cohorts AS (
    SELECT year(signup_date)::INTEGER AS signup_year, month,
        count(*) FILTER (exposed) AS at_risk,
        count(*) FILTER (exposed AND left_in = month) AS churned
    FROM exposure GROUP BY ALL
)
SELECT *, product(1 - churned / greatest(at_risk, 1)) OVER (PARTITION BY signup_year ORDER BY month) AS survival
FROM cohorts
