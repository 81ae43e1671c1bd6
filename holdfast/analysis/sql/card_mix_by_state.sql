SELECT home_state, card_type, count(*) AS customers,
    (20000 * count(*) + residents) // (2 * residents) / 100 AS pct
FROM (SELECT home_state, card_type, count(*) OVER (PARTITION BY home_state) AS residents FROM customers)
GROUP BY home_state, card_type, residents
