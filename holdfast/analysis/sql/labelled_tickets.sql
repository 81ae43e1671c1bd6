SELECT ticket_id, customer_id, reason, is_churned FROM support_tickets JOIN churn_labels USING (customer_id)
