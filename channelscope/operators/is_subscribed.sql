SELECT subscription_status AS status,
       lower(subscription_status) LIKE '%sub%' AND lower(subscription_status) NOT LIKE '%not%' AS subscribed
FROM (SELECT DISTINCT subscription_status FROM subscription_lines)
