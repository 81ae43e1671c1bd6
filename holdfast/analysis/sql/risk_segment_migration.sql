-- uses: monthly_segments
SELECT month, from_segment, to_segment, count(*) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY month, from_segment) AS share
FROM monthly_segments
WHERE NOT is_current
GROUP BY month, from_segment, to_segment
