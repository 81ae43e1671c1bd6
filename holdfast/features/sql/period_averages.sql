-- uses: latest_n_per_key
WITH periods AS (
    SELECT customer_id, month_rank <= 3 AS is_recent,
        sum(total_spend)::DOUBLE / count(total_spend) AS spend,
        sum(transaction_count) / count(transaction_count) AS txn
    FROM latest_n_per_key GROUP BY ALL
)
SELECT customer_id,
    max(spend) FILTER (is_recent) AS avg_spend_recent_3m,
    max(txn) FILTER (is_recent) AS avg_txn_recent_3m,
    max(spend) FILTER (NOT is_recent) AS avg_spend_prior_3m,
    max(txn) FILTER (NOT is_recent) AS avg_txn_prior_3m
FROM periods
GROUP BY customer_id
