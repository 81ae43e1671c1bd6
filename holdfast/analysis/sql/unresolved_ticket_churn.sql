SELECT ticket_band, unresolved_band,
    count(*) AS customers,
    count(*) FILTER (is_churned = 1) AS churned,
    (20000 * churned + count(*)) // (2 * count(*)) / 100 AS churn_rate_pct
FROM (
    SELECT customer_id, is_churned,
        least(count(DISTINCT ticket_id), 3)::INTEGER AS ticket_band,
        least(count(DISTINCT ticket_id) FILTER (resolved_flag = 0), 3)::INTEGER AS unresolved_band
    FROM churn_labels LEFT JOIN support_tickets USING (customer_id)
    WHERE is_churned IN (0, 1)
    GROUP BY ALL
)
GROUP BY ticket_band, unresolved_band
