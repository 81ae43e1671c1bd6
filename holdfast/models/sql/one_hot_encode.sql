-- uses: feature_table
WITH levels AS (
    SELECT list(DISTINCT card_type ORDER BY card_type)[2:] AS kept
    FROM feature_table WHERE dataset_split = 'train' AND card_type IS NOT NULL
)
SELECT customer_id, 'card_type_' || level AS feature, dataset_split, if(card_type = level, 1, 0) AS value
FROM (SELECT *, unnest((FROM levels)) AS level FROM feature_table)
