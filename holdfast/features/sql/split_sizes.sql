-- uses: train_test_split
SELECT dataset_split, count(*) AS count FROM train_test_split GROUP BY ALL
