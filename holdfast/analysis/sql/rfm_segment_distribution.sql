-- uses: rfm_scores
SELECT * EXCLUDE everyone, (20000 * customers + everyone) // (2 * everyone) / 100 AS pct
FROM (
    SELECT recency_score, frequency_score, monetary_score, count(*) AS customers,
        (SELECT count(*) FROM rfm_scores) AS everyone
    FROM rfm_scores GROUP BY 1, 2, 3
)
