WITH v AS (
  SELECT views,
         CASE WHEN regexp_full_match(regexp_replace(views, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?')
              THEN try_cast(regexp_replace(views, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS as_real
  FROM (SELECT DISTINCT views FROM traffic_lines WHERE views IS NOT NULL)
)
SELECT views, try_cast(trunc(as_real) AS BIGINT) AS as_integer, as_real FROM v
