WITH /*current_exports*/,
d AS (SELECT channel_id, day, CAST(sum(n_views) AS BIGINT) AS v FROM data_dates GROUP BY channel_id, day),
s AS (SELECT channel_id, day, CAST(sum(n_views) AS BIGINT) AS v FROM data_subscriptions GROUP BY channel_id, day)
SELECT coalesce(d.channel_id, s.channel_id) AS channel_id, coalesce(d.day, s.day) AS date,
       d.v AS daily_views, s.v AS status_views,
       coalesce(d.v, 0) = coalesce(s.v, 0) AS matches
FROM d FULL OUTER JOIN s ON s.channel_id = d.channel_id AND s.day = d.day
