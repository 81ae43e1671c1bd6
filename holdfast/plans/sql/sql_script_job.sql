SELECT card_type, churn_labels.is_churned, count(*) AS customers,
    sum((SELECT sum(total_spend) FROM monthly_activity a WHERE a.customer_id = c.customer_id)) AS lifetime_spend,
    sum((SELECT count(*) FROM support_tickets t WHERE t.customer_id = c.customer_id))::BIGINT AS tickets,
    sum((
        SELECT count(*) FROM support_tickets t
        WHERE t.customer_id = c.customer_id AND regexp_full_match(reason, '[a-z_]{1,32}') IS NOT TRUE
    ))::BIGINT AS uncoded_tickets
FROM customers c JOIN churn_labels USING (customer_id)
GROUP BY card_type, churn_labels.is_churned
