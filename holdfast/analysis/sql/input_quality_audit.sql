-- uses: table_row_counts
WITH null_counts AS (
    SELECT 'customers' AS table_name, count(*) - count(COLUMNS(*)) FROM customers
    UNION ALL BY NAME
    SELECT 'monthly_activity' AS table_name, count(*) - count(COLUMNS(*)) FROM monthly_activity
    UNION ALL BY NAME
    SELECT 'churn_labels' AS table_name, count(*) - count(COLUMNS(*)) FROM churn_labels
    UNION ALL BY NAME
    SELECT 'support_tickets' AS table_name, count(*) - count(COLUMNS(*)) FROM support_tickets
), mentions AS (
    SELECT 'monthly_activity' AS table_name, customer_id FROM monthly_activity
    UNION ALL SELECT 'churn_labels', customer_id FROM churn_labels
    UNION ALL SELECT 'support_tickets', customer_id FROM support_tickets
), findings(table_name, check_name, failing_rows) AS (
    SELECT table_name, 'null:' || name, value FROM (UNPIVOT null_counts ON COLUMNS(* EXCLUDE table_name))
    UNION ALL SELECT 'customers', 'repeated_row', count(*) - count(DISTINCT t) FROM customers t
    UNION ALL SELECT 'monthly_activity', 'repeated_row', count(*) - count(DISTINCT t) FROM monthly_activity t
    UNION ALL SELECT 'churn_labels', 'repeated_row', count(*) - count(DISTINCT t) FROM churn_labels t
    UNION ALL SELECT 'support_tickets', 'repeated_row', count(*) - count(DISTINCT t) FROM support_tickets t
    UNION ALL
    SELECT table_name, 'unknown_customer', count(customer_id)
    FROM table_row_counts LEFT JOIN (FROM mentions ANTI JOIN customers USING (customer_id)) USING (table_name)
    WHERE table_name <> 'customers'
    GROUP BY table_name
    UNION ALL
    SELECT 'monthly_activity', 'mid_month', count(*) FROM monthly_activity WHERE day(activity_month) <> 1
    UNION ALL
    SELECT 'monthly_activity', 'shared_month', coalesce(sum(statements), 0)
    FROM (
        SELECT count(*) AS statements FROM monthly_activity
        WHERE activity_month IS NOT NULL
        GROUP BY customer_id, date_trunc('month', activity_month)
        HAVING count(DISTINCT statement_id) > 1
    )
    UNION ALL
    SELECT 'customers', 'no_activity', count(*) FROM customers ANTI JOIN monthly_activity USING (customer_id)
    UNION ALL
    SELECT 'customers', 'no_label', count(*) FROM customers ANTI JOIN churn_labels USING (customer_id)
)
SELECT table_name, check_name, failing_rows::BIGINT AS failing_rows, row_count AS total_rows
FROM findings JOIN table_row_counts USING (table_name)
