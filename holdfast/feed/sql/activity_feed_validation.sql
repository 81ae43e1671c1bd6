-- uses: parsed_feed
SELECT DISTINCT feed_id, statement_id, customer_id, activity_month, total_spend, reject_reason FROM parsed_feed
