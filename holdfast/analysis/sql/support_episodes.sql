WITH contacts AS (
    SELECT *, coalesce(epoch_us(opened_at) - epoch_us(lag(opened_at) OVER in_order) > 168 * 3600 * 1e6, true) AS opens
    FROM (SELECT DISTINCT * FROM support_tickets WHERE customer_id IS NOT NULL AND opened_at IS NOT NULL)
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY opened_at, ticket_id)
), episodes AS (
    SELECT customer_id, episode, min(opened_at) AS started_at, max(opened_at) AS ended_at, count(*) AS tickets,
        count(*) FILTER (resolved_flag = 0) AS unresolved_tickets,
        first(reason ORDER BY opened_at, ticket_id) AS first_reason,
        last(resolved_flag ORDER BY opened_at, ticket_id) AS last_resolved_flag
    FROM (
        SELECT *, sum(opens::INT) OVER (PARTITION BY customer_id ORDER BY opened_at, ticket_id)::INT AS episode
        FROM contacts
    )
    GROUP BY ALL
)
SELECT episodes.*,
    CASE is_churned
        WHEN 0 THEN 0
        WHEN 1 THEN (date_diff('month', make_timestamp(epoch_us(ended_at))::DATE, churn_month) BETWEEN 0 AND 3)::INT
    END AS left_within_3m
FROM episodes LEFT JOIN churn_labels USING (customer_id)
