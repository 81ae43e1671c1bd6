-- uses: rfm_scores, risk_segments, ticket_summary
SELECT customer_id, card_type, home_state, signup_date, is_churned, recency_score, frequency_score,
    monetary_score, risk_segment, coalesce(ticket_count, 0) AS ticket_count, latest_reason
FROM customers
LEFT JOIN rfm_scores USING (customer_id)
LEFT JOIN risk_segments USING (customer_id)
LEFT JOIN ticket_summary USING (customer_id)
