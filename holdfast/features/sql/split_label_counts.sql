-- uses: train_test_split
SELECT dataset_split, is_churned, count(*) AS count FROM train_test_split GROUP BY ALL
