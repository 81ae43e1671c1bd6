-- uses: monthly_segments
WITH RECURSIVE states AS (
    SELECT unnest(['HIGH_RISK', 'MEDIUM_RISK', 'LOW_RISK', 'GONE']) AS state
), chances AS (
    SELECT state, coalesce(to_segment, state) AS next_state,
        count(*) / sum(count(*)) OVER (PARTITION BY state) AS chance
    FROM states LEFT JOIN monthly_segments ON from_segment = state AND NOT is_current
    GROUP BY 1, 2
), reached(step, state, expected_customers) AS (
    SELECT 0, from_segment, count(*)::DOUBLE FROM monthly_segments WHERE is_current GROUP BY 2
    UNION ALL
    SELECT step + 1, next_state, sum(expected_customers * chance)
    FROM reached JOIN chances USING (state)
    WHERE step < 12
    GROUP BY 1, 2
)
SELECT step::INTEGER AS step, state, coalesce(expected_customers, 0) AS expected_customers
FROM (SELECT unnest(range(13)) AS step, state FROM states) LEFT JOIN reached USING (step, state)
