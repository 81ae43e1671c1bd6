-- uses: lifetime_spend
SELECT * FROM lifetime_spend ORDER BY lifetime_spend DESC NULLS LAST, customer_id LIMIT 10
