-- uses: feature_snapshots
WITH wide AS (
    SELECT snapshot_month = '2025-06-01' AS is_earlier,
        * EXCLUDE (snapshot_month, customer_id, months_of_data_available, leaves_in_3m)
        REPLACE (least(spend_trend_ratio, 5) AS spend_trend_ratio, least(txn_trend_ratio, 5) AS txn_trend_ratio)
    FROM feature_snapshots
    WHERE snapshot_month IN ('2025-06-01', '2025-09-01')
), banded AS (
    SELECT name AS feature, is_earlier,
        sum(is_earlier::INTEGER) OVER everyone::BIGINT AS earlier_customers,
        count(*) OVER everyone - earlier_customers AS later_customers,
        least(10 * coalesce(sum(is_earlier::INTEGER) OVER below, 0) // greatest(earlier_customers, 1), 9) AS band
    FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE is_earlier)::DOUBLE)
    WINDOW everyone AS (PARTITION BY name),
        below AS (everyone ORDER BY round(value, 9) RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
), shares AS (
    SELECT feature, earlier_customers, later_customers,
        greatest(count(*) FILTER (is_earlier), 0.5) / nullif(earlier_customers, 0) AS earlier,
        greatest(count(*) FILTER (NOT is_earlier), 0.5) / nullif(later_customers, 0) AS later
    FROM banded
    GROUP BY feature, earlier_customers, later_customers, band
)
SELECT feature, earlier_customers, later_customers, sum((later - earlier) * ln(later / earlier)) AS psi
FROM shares
GROUP BY ALL
