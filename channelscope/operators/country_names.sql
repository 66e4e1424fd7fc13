WITH names(code, name) AS (
  VALUES ('US', 'United States'), ('IN', 'India'), ('ET', 'Ethiopia'), ('GB', 'United Kingdom'),
         ('CA', 'Canada'), ('AU', 'Australia'), ('DE', 'Germany'), ('FR', 'France'), ('BR', 'Brazil'),
         ('MX', 'Mexico'), ('NG', 'Nigeria'), ('PK', 'Pakistan'), ('ID', 'Indonesia'),
         ('PH', 'Philippines'), ('JP', 'Japan'), ('KR', 'South Korea'), ('ES', 'Spain'),
         ('IT', 'Italy'), ('NL', 'Netherlands'), ('RU', 'Russia'), ('ZA', 'South Africa'),
         ('EG', 'Egypt'), ('KE', 'Kenya'), ('GH', 'Ghana'), ('TR', 'Turkey'), ('SA', 'Saudi Arabia'),
         ('AE', 'United Arab Emirates'), ('SG', 'Singapore'), ('MY', 'Malaysia')
)
SELECT g.country, coalesce(n.name, g.country) AS country_name
FROM (SELECT DISTINCT geography AS country FROM geography_lines WHERE geography IS NOT NULL) g
LEFT JOIN names n ON n.code = upper(g.country)
