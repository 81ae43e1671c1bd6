SELECT customer_id,
    if(('0x' || md5('42:' || customer_id)[:8])::BIGINT / 4294967296 <= 0.8, 'train', 'test') AS dataset_split,
    is_churned
FROM (SELECT DISTINCT customer_id FROM monthly_activity) LEFT JOIN churn_labels USING (customer_id)
