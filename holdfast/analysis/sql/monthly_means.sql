SELECT month,
    sign(cents) * ((2 * abs(cents) + amounts) // (2 * amounts)) / 100 AS avg_total_spend,
    sign(redeemed) * ((2000 * abs(redeemed) + reward_flags) // (2 * reward_flags)) / 1000
        AS avg_rewards_redeemed_flag,
    sign(late) * ((20000 * abs(late) + late_flags) // (2 * late_flags)) / 10000 AS avg_late_payment_flag
FROM (
    SELECT date_trunc('month', activity_month)::DATE AS month,
        (sum(total_spend) * 100)::HUGEINT AS cents, nullif(count(total_spend), 0) AS amounts,
        sum(rewards_redeemed_flag) AS redeemed, nullif(count(rewards_redeemed_flag), 0) AS reward_flags,
        sum(late_payment_flag) AS late, nullif(count(late_payment_flag), 0) AS late_flags
    FROM monthly_activity GROUP BY 1
)
