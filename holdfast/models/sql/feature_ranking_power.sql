-- uses: numeric_inputs
-- The area follows from the leavers' rank sum (Mann-Whitney), with tied values sharing their mean rank.
WITH ranked AS (
    SELECT *,
        (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank,
        sum(is_churned) OVER rising / nullif(sum(is_churned) OVER everyone, 0)
            - sum(1 - is_churned) OVER rising / nullif(sum(1 - is_churned) OVER everyone, 0) AS gap
    FROM numeric_inputs
    WINDOW everyone AS (PARTITION BY dataset_split, feature), rising AS (everyone ORDER BY round(value, 9))
)
SELECT dataset_split, feature,
    count(*) FILTER (is_churned = 1) AS churned,
    count(*) FILTER (is_churned = 0) AS retained,
    (sum(mean_rank * is_churned) - churned * (churned + 1) / 2) / nullif(churned * retained, 0) AS roc_auc,
    max(abs(gap)) AS ks
FROM ranked
GROUP BY dataset_split, feature
