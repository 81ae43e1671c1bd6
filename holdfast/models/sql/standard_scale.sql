-- uses: assemble_features
WITH statistics AS (
    SELECT feature, favg(value) AS mean, if(min(value) = max(value), 1, stddev_pop(value)) AS deviation
    FROM assemble_features WHERE dataset_split = 'train' GROUP BY feature
)
SELECT customer_id, feature, dataset_split, (value - mean) / deviation AS z_score
FROM assemble_features JOIN statistics USING (feature)
