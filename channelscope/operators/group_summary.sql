WITH /*current_exports*/
SELECT channel_id, subscription_status AS audience_type, CAST(sum(n_views) AS BIGINT) AS views
FROM data_subscriptions
WHERE subscription_status IS NOT NULL
GROUP BY channel_id, subscription_status
ORDER BY channel_id, views DESC NULLS LAST, audience_type
