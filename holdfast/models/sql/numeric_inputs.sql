-- uses: model_rows, input_names
SELECT customer_id, feature, feature_index, value, dataset_split, is_churned
FROM (UNPIVOT model_rows ON COLUMNS('_[36]m$|_ratio$|^age$')::DOUBLE INTO NAME feature VALUE value)
JOIN input_names USING (feature)
