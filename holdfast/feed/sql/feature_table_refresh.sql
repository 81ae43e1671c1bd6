-- uses: activity_feed_merge as monthly_activity, feature_table
SELECT * FROM feature_table
