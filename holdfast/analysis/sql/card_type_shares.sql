SELECT card_type, count(*) AS customers, (20000 * count(*) + everyone) // (2 * everyone) / 100 AS pct
FROM (SELECT card_type, count(*) OVER () AS everyone FROM customers)
GROUP BY card_type, everyone
