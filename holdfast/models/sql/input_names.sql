-- The numeric model inputs, in order.
SELECT unnest([
        'avg_spend_last_6m', 'total_spend_last_6m', 'avg_txn_count_last_6m', 'total_support_calls_last_6m',
        'rewards_redemptions_last_6m', 'late_payments_last_6m', 'spend_trend_ratio', 'txn_trend_ratio',
        'avg_spend_recent_3m', 'age'
    ]) AS feature,
    unnest(range(1, 11))::INTEGER AS feature_index
