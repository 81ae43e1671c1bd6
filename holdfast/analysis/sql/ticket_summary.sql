SELECT customer_id, count(DISTINCT ticket_id) AS ticket_count,
    first(reason ORDER BY opened_at DESC NULLS LAST, ticket_id DESC) AS latest_reason
FROM support_tickets
WHERE customer_id IS NOT NULL
GROUP BY customer_id
