SELECT * EXCLUDE (posted_at) REPLACE (date_trunc('month', activity_month)::DATE AS activity_month),
    make_timestamp(epoch_us(posted_at))::DATE AS posted_on
FROM monthly_activity
