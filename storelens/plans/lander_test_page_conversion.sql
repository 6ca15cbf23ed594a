-- Conversion and revenue per session of each landing page during the test.
WITH seg AS (
  SELECT * FROM website_sessions
  WHERE created_at BETWEEN TIMESTAMP '2012-06-19 00:00:00' AND TIMESTAMP '2012-07-29 00:00:00'
    AND lower(trim(utm_source)) = 'gsearch'
    AND lower(trim(utm_campaign)) = 'nonbrand'
), firsts AS (
  SELECT s.website_session_id, MIN(p.website_pageview_id) AS first_id
  FROM seg s LEFT JOIN website_pageviews p ON p.website_session_id = s.website_session_id
  GROUP BY 1
), urls AS (
  SELECT DISTINCT website_pageview_id, pageview_url FROM website_pageviews
), landing AS (
  SELECT f.website_session_id, regexp_replace(split_part(lower(u.pageview_url), '?', 1), '/$', '') AS landing_page
  FROM firsts f LEFT JOIN urls u ON u.website_pageview_id = f.first_id
)
SELECT l.landing_page,
  COUNT(DISTINCT s.website_session_id) AS sessions,
  COUNT(DISTINCT o.order_id) AS orders,
  CAST(COUNT(DISTINCT o.order_id) AS DOUBLE) / COUNT(DISTINCT s.website_session_id) AS cvr,
  CAST(SUM(o.price_usd) AS DECIMAL(22,2)) AS revenue,
  CAST(SUM(o.price_usd) AS DOUBLE) / COUNT(DISTINCT s.website_session_id) AS revenue_per_session
FROM seg s
JOIN landing l ON l.website_session_id = s.website_session_id
LEFT JOIN website_orders o ON o.website_session_id = s.website_session_id
GROUP BY 1
