-- Session funnel per landing page and device for gsearch nonbrand test traffic.
WITH seg AS (
  SELECT * FROM website_sessions
  WHERE created_at BETWEEN TIMESTAMP '2012-06-19 00:00:00' AND TIMESTAMP '2012-07-29 00:00:00'
    AND lower(trim(utm_source)) = 'gsearch' AND lower(trim(utm_campaign)) = 'nonbrand'
), pv AS (
  SELECT DISTINCT website_pageview_id, website_session_id,
    regexp_replace(split_part(lower(pageview_url), '?', 1), '/$', '') AS pg
  FROM website_pageviews
), firsts AS (
  SELECT s.website_session_id, MIN(p.website_pageview_id) AS first_id
  FROM seg s LEFT JOIN pv p ON p.website_session_id = s.website_session_id GROUP BY 1
), ord AS (
  SELECT website_session_id, COUNT(*) AS n FROM website_orders GROUP BY 1
), per AS (
  SELECT s.website_session_id, fp.pg AS landing_page, nullif(lower(trim(s.device_type)), '') AS device_type,
    MAX(CASE WHEN p.pg = '/products' THEN 1 ELSE 0 END) AS pr,
    MAX(CASE WHEN p.pg = '/cart' THEN 1 ELSE 0 END) AS ca,
    MAX(CASE WHEN p.pg IN ('/billing', '/billing-2') THEN 1 ELSE 0 END) AS bi
  FROM seg s
  JOIN firsts f ON f.website_session_id = s.website_session_id
  LEFT JOIN pv fp ON fp.website_pageview_id = f.first_id
  LEFT JOIN pv p ON p.website_session_id = s.website_session_id
  GROUP BY 1, 2, 3
)
SELECT per.landing_page, per.device_type, COUNT(*) AS sessions,
  CAST(SUM(pr) AS BIGINT) AS products_sessions, CAST(SUM(ca) AS BIGINT) AS cart_sessions,
  CAST(SUM(bi) AS BIGINT) AS billing_sessions,
  COUNT(ord.n) AS ordering_sessions,
  CAST(COUNT(ord.n) AS DOUBLE) / COUNT(*) AS conversion_rate
FROM per LEFT JOIN ord ON ord.website_session_id = per.website_session_id
GROUP BY 1, 2
