-- uses: trailing_features, filled_trends, train_test_split
SELECT trailing_features.*, filled_trends.* EXCLUDE (customer_id), age, card_type, home_state,
    train_test_split.is_churned, dataset_split
FROM trailing_features
JOIN filled_trends USING (customer_id)
JOIN train_test_split USING (customer_id)
LEFT JOIN customers USING (customer_id)
