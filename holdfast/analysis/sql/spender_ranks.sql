-- uses: lifetime_spend
SELECT customer_id, card_type, lifetime_spend,
    dense_rank() OVER (PARTITION BY card_type ORDER BY lifetime_spend DESC NULLS LAST) AS spend_rank
FROM customers JOIN lifetime_spend USING (customer_id)
