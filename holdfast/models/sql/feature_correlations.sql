-- uses: numeric_inputs
WITH variables AS (
    SELECT customer_id, feature, value FROM numeric_inputs
    UNION ALL SELECT customer_id, 'is_churned', is_churned FROM model_rows
), pairs AS (
    SELECT feature AS feature_a, unnest(later) AS feature_b
    FROM (
        SELECT feature,
            list(feature) OVER (ORDER BY feature_index ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later
        FROM (FROM input_names UNION ALL SELECT 'is_churned', 11)
    )
)
SELECT feature_a, feature_b, count(a.value) AS customers,
    if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS correlation
FROM pairs
LEFT JOIN (variables a JOIN variables b USING (customer_id)) ON a.feature = feature_a AND b.feature = feature_b
GROUP BY feature_a, feature_b
