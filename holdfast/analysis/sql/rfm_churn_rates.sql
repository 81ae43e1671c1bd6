-- uses: rfm_scores
SELECT dimension, score,
    count(*) AS customers,
    count(*) FILTER (is_churned IN (0, 1)) AS labelled,
    count(*) FILTER (is_churned = 1) AS churned,
    churned / nullif(labelled, 0) AS churn_rate,
    coalesce(sum(monetary) FILTER (is_churned = 1), 0) AS churned_spend
FROM (
    SELECT customer_id, monetary,
        unnest(['recency', 'frequency', 'monetary']) AS dimension,
        unnest([recency_score, frequency_score, monetary_score]) AS score
    FROM rfm_scores
) LEFT JOIN churn_labels USING (customer_id)
GROUP BY dimension, score
