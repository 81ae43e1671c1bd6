SELECT 'call' AS channel, customer_id, date_trunc('month', activity_month)::DATE AS month,
    customer_support_calls AS contacts
FROM monthly_activity
WHERE customer_support_calls > 0
UNION ALL
SELECT 'ticket', customer_id, date_trunc('month', make_timestamp(epoch_us(opened_at)))::DATE, 1
FROM support_tickets
