-- uses: period_averages
SELECT *,
    if(avg_spend_prior_3m > 0, avg_spend_recent_3m / avg_spend_prior_3m, 1) AS spend_trend_ratio,
    if(avg_txn_prior_3m > 0, avg_txn_recent_3m / avg_txn_prior_3m, 1) AS txn_trend_ratio
FROM period_averages
