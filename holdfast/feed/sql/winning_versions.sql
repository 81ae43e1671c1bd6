-- uses: parsed_feed
SELECT *, count(DISTINCT feed_id) OVER (PARTITION BY statement_id) AS versions
FROM parsed_feed
WHERE reject_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY statement_id ORDER BY sent_at DESC, feed_id DESC) = 1
