-- uses: lifetime_spend, ticket_summary
SELECT customer_id, card_type, churn_month, lifetime_spend, ticket_count, latest_reason
FROM customers
LEFT JOIN churn_labels USING (customer_id)
LEFT JOIN lifetime_spend USING (customer_id)
LEFT JOIN ticket_summary USING (customer_id)
