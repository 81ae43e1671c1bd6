-- Every delivered row with its month and amount parsed, and the first reason to reject it.
WITH parsed AS (
    SELECT * EXCLUDE (activity_month, total_spend), activity_month AS month_text, total_spend AS spend_text,
        CASE WHEN regexp_full_match(month_text, '(?s) *[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?')
                AND trim(month_text, ' ')[:4] <> '0000'
            THEN try_cast(trim(month_text, ' ')[:10] AS DATE) END AS parsed_month,
        CASE WHEN regexp_full_match(spend_text, ' *-?[0-9]{1,16}(\.[0-9]{1,2})? *')
            THEN try_cast(trim(spend_text, ' ') AS DECIMAL(18, 2)) END AS parsed_spend
    FROM activity_feed
)
SELECT * RENAME (parsed_month AS activity_month, parsed_spend AS total_spend),
    CASE
        WHEN statement_id IS NULL OR customer_id IS NULL THEN 'missing_id'
        WHEN parsed_month IS NULL THEN 'bad_month'
        WHEN spend_text IS NOT NULL AND parsed_spend IS NULL THEN 'bad_spend'
        WHEN transaction_count < 0 OR customer_support_calls < 0 THEN 'bad_count'
        WHEN rewards_redeemed_flag NOT IN (0, 1) OR late_payment_flag NOT IN (0, 1) OR voided_flag NOT IN (0, 1)
            THEN 'bad_flag'
    END AS reject_reason
FROM parsed
