-- Each customer's segment at the end of every month in which they have a statement, and the one after it.
WITH dated AS (
    SELECT *, date_trunc('month', activity_month)::DATE AS month,
        row_number() OVER (PARTITION BY customer_id ORDER BY activity_month, statement_id) AS place
    FROM monthly_activity WHERE activity_month IS NOT NULL
), seen AS (
    SELECT customer_id, month, max(place) AS so_far, max(place) - unnest([0, 1, 2]) AS place
    FROM dated GROUP BY customer_id, month
), sums AS (
    SELECT customer_id, seen.month,
        coalesce(sum(total_spend), if(so_far > 3, 0, NULL)) AS spend,
        coalesce(sum(rewards_redeemed_flag), if(so_far > 3, 0, NULL)) AS rewards,
        sum(customer_support_calls) AS calls
    FROM seen JOIN dated USING (customer_id, place)
    GROUP BY customer_id, seen.month, so_far
), segmented AS (
    SELECT customer_id, month,
        CASE
            WHEN (rewards = 0 AND spend < 1000) IS NOT TRUE THEN 'LOW_RISK'
            WHEN spend < 500 AND calls >= 1 THEN 'HIGH_RISK'
            ELSE 'MEDIUM_RISK'
        END AS from_segment
    FROM sums
)
SELECT *,
    coalesce(lead(from_segment) OVER (PARTITION BY customer_id ORDER BY month), 'GONE') AS to_segment,
    month = max(month) OVER () AS is_current
FROM segmented
