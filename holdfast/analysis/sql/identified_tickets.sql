SELECT * EXCLUDE (opened_at) FROM support_tickets WHERE customer_id IS NOT NULL
