-- uses: feature_table
-- The rows that models can use, with both ratios capped.
SELECT * REPLACE (least(spend_trend_ratio, 5) AS spend_trend_ratio, least(txn_trend_ratio, 5) AS txn_trend_ratio)
FROM feature_table
WHERE is_churned IN (0, 1) AND COLUMNS(* EXCLUDE (card_type, home_state)) IS NOT NULL
