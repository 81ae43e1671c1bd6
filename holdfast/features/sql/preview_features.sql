-- uses: feature_table
SELECT * FROM feature_table ORDER BY customer_id LIMIT 10
