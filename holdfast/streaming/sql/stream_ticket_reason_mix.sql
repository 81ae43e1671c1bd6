SELECT date_trunc('week', make_timestamp(epoch_us(opened_at)))::DATE AS week_start, card_type, reason,
    count(DISTINCT ticket_id) AS ticket_count,
    count(DISTINCT ticket_id) FILTER (resolved_flag = 0) AS unresolved_count
FROM support_tickets LEFT JOIN customers USING (customer_id)
WHERE opened_at IS NOT NULL
GROUP BY ALL
