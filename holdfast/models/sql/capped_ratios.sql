-- uses: filled_trends
SELECT customer_id, least(COLUMNS('_trend_ratio'), 5) FROM filled_trends
