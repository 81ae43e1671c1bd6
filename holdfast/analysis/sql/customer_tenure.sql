SELECT customer_id, signup_date,
    date_diff('month', signup_date, DATE '2025-12-01')
        - (signup_date < DATE '2025-12-01' AND day(signup_date) > 1)::INTEGER AS tenure_months
FROM customers
