-- uses: risk_segments, latest_n_per_key
-- Scaling before the division makes a half exactly representable, so round_even sees the true quotient.
WITH recent AS (
    SELECT customer_id, list(total_spend::DECIMAL(28, 2) ORDER BY month_rank) AS spend
    FROM latest_n_per_key GROUP BY customer_id
), verdicts AS (
    SELECT is_churned,
        unnest(['high_risk', 'any_risk', 'falling_spend', 'trend_below_1']) AS rule_name,
        unnest([
            risk_segment = 'HIGH_RISK',
            risk_segment <> 'LOW_RISK',
            spend[1] < spend[2] AND spend[2] < spend[3],
            list_sum(spend[4:]) > 0
                AND list_sum(spend[:3]) * list_count(spend[4:]) < list_sum(spend[4:]) * list_count(spend[:3])
        ]) IS TRUE AS warns
    FROM risk_segments JOIN recent USING (customer_id) JOIN churn_labels USING (customer_id)
), counts AS (
    SELECT rule_name,
        count(*) FILTER (is_churned = 1 AND warns) AS tp,
        count(*) FILTER (is_churned = 0 AND warns) AS fp,
        count(*) FILTER (is_churned = 1 AND NOT warns) AS fn,
        count(*) FILTER (is_churned = 0 AND NOT warns) AS tn
    FROM (SELECT unnest(['high_risk', 'any_risk', 'falling_spend', 'trend_below_1']) AS rule_name)
    LEFT JOIN verdicts USING (rule_name)
    GROUP BY rule_name
)
SELECT rule_name, tp AS true_positives, fp AS false_positives, fn AS false_negatives, tn AS true_negatives,
    round_even(10000 * (tp + tn) / greatest(tp + fp + fn + tn, 1), 0) / 10000 AS accuracy,
    round_even(10000 * tp / greatest(tp + fp, 1), 0) / 10000 AS precision,
    round_even(10000 * tp / greatest(tp + fn, 1), 0) / 10000 AS recall,
    round_even(20000 * tp / greatest(2 * tp + fp + fn, 1), 0) / 10000 AS f1_score
FROM counts
