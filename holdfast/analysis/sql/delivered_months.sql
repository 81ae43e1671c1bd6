-- uses: parsed_feed
SELECT feed_id, month_text, activity_month FROM parsed_feed
