SELECT card_type, is_churned, count(*) AS customers FROM customers GROUP BY ALL
