-- Every statement, numbered from the customer's newest.
SELECT *, row_number() OVER (
    PARTITION BY customer_id ORDER BY activity_month DESC NULLS LAST, statement_id DESC
) AS month_rank
FROM monthly_activity
