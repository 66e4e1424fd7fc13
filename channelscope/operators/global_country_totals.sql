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
grouped AS (
  SELECT geography AS country, CAST(sum(n_views) AS BIGINT) AS views,
         count(DISTINCT channel_id) AS channels
  FROM data_geography GROUP BY geography
)
SELECT g.country, CASE WHEN g.country IS NOT NULL THEN coalesce(n.name, g.country) END AS country_name,
       g.views, g.channels
FROM grouped g LEFT JOIN names n ON n.code = upper(g.country)
