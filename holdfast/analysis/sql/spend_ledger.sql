SELECT statement_id AS entry_id, customer_id, activity_month AS period, 'card_spend' AS account,
    total_spend AS amount
FROM monthly_activity
