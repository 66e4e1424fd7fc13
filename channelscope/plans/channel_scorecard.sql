WITH /*current_exports*/,
names(code, name) AS (
  VALUES ('US', 'United States'), ('IN', 'India'), ('ET', 'Ethiopia'), ('GB', 'United Kingdom'),
         ('CA', 'Canada'), ('AU', 'Australia'), ('DE', 'Germany'), ('FR', 'France'), ('BR', 'Brazil'),
         ('MX', 'Mexico'), ('NG', 'Nigeria'), ('PK', 'Pakistan'), ('ID', 'Indonesia'),
         ('PH', 'Philippines'), ('JP', 'Japan'), ('KR', 'South Korea'), ('ES', 'Spain'),
         ('IT', 'Italy'), ('NL', 'Netherlands'), ('RU', 'Russia'), ('ZA', 'South Africa'),
         ('EG', 'Egypt'), ('KE', 'Kenya'), ('GH', 'Ghana'), ('TR', 'Turkey'), ('SA', 'Saudi Arabia'),
         ('AE', 'United Arab Emirates'), ('SG', 'Singapore'), ('MY', 'Malaysia')
),
ct AS (SELECT channel_id, sum(n_views) AS v FROM data_content GROUP BY channel_id),
s AS (
  SELECT channel_id, sum(n_views) AS t,
         sum(CASE WHEN lower(subscription_status) LIKE '%sub%' AND lower(subscription_status) NOT LIKE '%not%'
                  THEN n_views END) AS s
  FROM data_subscriptions WHERE subscription_status IS NOT NULL GROUP BY channel_id
),
src AS (
  SELECT channel_id, traffic_source, row_number() OVER (PARTITION BY channel_id ORDER BY v DESC, traffic_source) AS rn
  FROM (SELECT channel_id, traffic_source, coalesce(sum(n_views), 0) AS v
        FROM data_traffic WHERE traffic_source IS NOT NULL GROUP BY channel_id, traffic_source)
),
geo AS (
  SELECT channel_id, country, row_number() OVER (PARTITION BY channel_id ORDER BY v DESC, country) AS rn
  FROM (SELECT channel_id, geography AS country, coalesce(sum(n_views), 0) AS v
        FROM data_geography WHERE geography IS NOT NULL GROUP BY channel_id, geography)
),
peak AS (
  SELECT channel_id, day, n_views, row_number() OVER (PARTITION BY channel_id ORDER BY n_views DESC, day) AS rn
  FROM data_dates WHERE n_views IS NOT NULL
)
SELECT c.channel_id, c.handle, c.title, CAST(coalesce(ct.v, 0) AS BIGINT) AS total_views,
       CASE WHEN s.t <> 0 THEN coalesce(s.s, 0) / s.t END AS subscribed_view_share,
       src.traffic_source AS top_source, geo.country AS top_country,
       peak.day AS peak_date, peak.n_views AS peak_views
FROM channels c
LEFT JOIN ct ON ct.channel_id = c.channel_id
LEFT JOIN s ON s.channel_id = c.channel_id
LEFT JOIN src ON src.channel_id = c.channel_id AND src.rn = 1
LEFT JOIN geo ON geo.channel_id = c.channel_id AND geo.rn = 1
LEFT JOIN peak ON peak.channel_id = c.channel_id AND peak.rn = 1
