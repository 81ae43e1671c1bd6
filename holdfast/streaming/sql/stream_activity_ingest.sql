SELECT date_trunc('month', activity_month)::DATE AS month,
    count(*) AS statements,
    sum(total_spend)::DECIMAL(28, 2) AS total_spend,
    count(*) FILTER (date_diff('month', activity_month, make_timestamp(epoch_us(posted_at))::DATE) >= 2)
        AS late_statements
FROM (SELECT DISTINCT * FROM monthly_activity)
GROUP BY 1
