-- uses: lifetime_spend
SELECT *, ntile(4) OVER (ORDER BY lifetime_spend NULLS FIRST, customer_id)::INTEGER AS spend_quartile
FROM lifetime_spend
