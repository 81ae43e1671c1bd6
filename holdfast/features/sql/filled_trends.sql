-- uses: trend_ratios
SELECT customer_id,
    coalesce(spend_trend_ratio, 1) AS spend_trend_ratio,
    coalesce(txn_trend_ratio, 1) AS txn_trend_ratio,
    coalesce(avg_spend_recent_3m, 0) AS avg_spend_recent_3m
FROM trend_ratios
