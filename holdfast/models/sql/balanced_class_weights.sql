-- uses: model_rows
SELECT customer_id, is_churned,
    count(*) OVER () / (count(DISTINCT is_churned) OVER () * count(*) OVER (PARTITION BY is_churned)) AS weight
FROM model_rows
WHERE dataset_split = 'train'
