-- uses: activity_feed_merge
SELECT statement_id, versions, feed_id AS winning_feed_id,
    if(
        statement_id IN (SELECT statement_id FROM monthly_activity),
        if(voided_flag = 1, 'removed', 'replaced'),
        if(voided_flag = 1, 'ignored', 'inserted')
    ) AS outcome,
    merged.customer_id, merged.activity_month, merged.total_spend
FROM winning_versions LEFT JOIN activity_feed_merge merged USING (statement_id)
