-- uses: lifetime_spend
SELECT customer_id, card_type, lifetime_spend
FROM customers JOIN lifetime_spend USING (customer_id)
WINDOW peers AS (PARTITION BY card_type)
QUALIFY lifetime_spend * count(lifetime_spend) OVER peers > sum(lifetime_spend) OVER peers
