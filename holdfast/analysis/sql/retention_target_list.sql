-- uses: risk_segments, lifetime_spend
SELECT customer_id, card_type,
    row_number() OVER (PARTITION BY card_type ORDER BY lifetime_spend DESC NULLS LAST, customer_id)::INTEGER
        AS target_rank,
    risk_segment, lifetime_spend
FROM risk_segments
JOIN lifetime_spend USING (customer_id)
JOIN customers USING (customer_id)
JOIN churn_labels USING (customer_id)
WHERE churn_labels.is_churned = 0 AND risk_segment IN ('HIGH_RISK', 'MEDIUM_RISK')
QUALIFY target_rank <= 100
