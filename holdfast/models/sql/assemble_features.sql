-- uses: numeric_inputs
WITH levels AS (
    SELECT list(DISTINCT card_type ORDER BY card_type)[2:] AS kept
    FROM model_rows WHERE dataset_split = 'train' AND card_type IS NOT NULL
), dummies AS (
    SELECT *, unnest(kept) AS level, generate_subscripts(kept, 1) AS place
    FROM (SELECT *, (FROM levels) AS kept FROM model_rows)
)
SELECT * FROM numeric_inputs
UNION ALL
SELECT customer_id, 'card_type_' || level, (10 + place)::INTEGER, if(card_type = level, 1, 0)::DOUBLE,
    dataset_split, is_churned
FROM dummies
