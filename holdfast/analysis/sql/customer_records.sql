SELECT customer_id, age, card_type, home_state, is_churned, signup_date FROM customers
