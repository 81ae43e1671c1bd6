-- uses: ranked_statements
SELECT customer_id, statement_id, activity_month, month_rank FROM ranked_statements
