-- uses: table_row_counts, churn_distribution, mom_spend_change, declining_spend, rfm_scores
-- uses: risk_segments, ticket_reason_mix, spend_trajectory, churn_rate_by_segment, nth_top_spender
WITH totals(report, row_count, total) AS (
    SELECT 'table_row_counts', count(*), sum(row_count::DECIMAL(28, 2)) FROM table_row_counts
    UNION ALL SELECT 'churn_distribution', count(*), sum(cnt)::BIGINT FROM churn_distribution
    UNION ALL SELECT 'mom_spend_change', count(*), sum(mom_change) FROM mom_spend_change
    UNION ALL SELECT 'declining_spend', count(*), sum(declining_3_months_flag)::BIGINT FROM declining_spend
    UNION ALL SELECT 'rfm_scores', count(*), sum(monetary) FROM rfm_scores
    UNION ALL SELECT 'risk_segments', count(*), sum(spend_last_3_months) FROM risk_segments
    UNION ALL SELECT 'ticket_reason_mix', count(*), sum(ticket_count)::BIGINT FROM ticket_reason_mix
    UNION ALL SELECT 'spend_trajectory', count(*), sum(avg_spend::DECIMAL(28, 2)) FROM spend_trajectory
    UNION ALL SELECT 'churn_rate_by_segment', count(*), sum(churned_customers)::BIGINT FROM churn_rate_by_segment
    UNION ALL SELECT 'nth_top_spender', count(*), sum(lifetime_spend) FROM nth_top_spender
)
SELECT report, row_count, coalesce(total, 0)::DECIMAL(38, 2) AS control_total FROM totals
