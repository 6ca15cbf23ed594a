-- One wide row per session: normalised tags, channel, landing page, depth, billing page, orders, revenue.
WITH pv AS (
  SELECT DISTINCT website_pageview_id, website_session_id, pageview_url,
    regexp_replace(split_part(lower(pageview_url), '?', 1), '/$', '') AS pg
  FROM website_pageviews
), per AS (
  SELECT website_session_id,
    MIN(website_pageview_id) AS first_id,
    COUNT(*) AS pageviews,
    MAX(CASE WHEN pg IN ('/home', '/lander-1') THEN 1 WHEN pg = '/products' THEN 2
             WHEN pg = '/the-original-mr-fuzzy' THEN 3 WHEN pg = '/cart' THEN 4 WHEN pg = '/shipping' THEN 5
             WHEN pg IN ('/billing', '/billing-2') THEN 6 WHEN pg = '/thank-you-for-your-order' THEN 7 ELSE 0 END) AS max_step,
    MAX(CASE WHEN pg = '/billing' THEN 1 ELSE 0 END) AS b1,
    MAX(CASE WHEN pg = '/billing-2' THEN 1 ELSE 0 END) AS b2
  FROM pv GROUP BY 1
), ord AS (
  SELECT website_session_id, COUNT(DISTINCT order_id) AS orders, SUM(price_usd) AS revenue
  FROM website_orders GROUP BY 1
)
SELECT s.website_session_id, s.created_at,
  nullif(lower(trim(s.utm_source)), '') AS utm_source,
  nullif(lower(trim(s.utm_campaign)), '') AS utm_campaign,
  nullif(lower(trim(s.device_type)), '') AS device_type,
  COALESCE(nullif(lower(trim(s.utm_source)), ''),
           CASE WHEN nullif(s.http_referer, '') IS NOT NULL THEN 'organic' END, 'direct') AS channel,
  f.pg AS landing_page,
  COALESCE(per.pageviews, 0) AS pageviews,
  CAST(COALESCE(per.max_step, 0) AS INTEGER) AS max_step,
  CASE WHEN per.b1 = 1 AND per.b2 = 1 THEN 'both' WHEN per.b1 = 1 THEN '/billing' WHEN per.b2 = 1 THEN '/billing-2' END AS billing_page,
  COALESCE(ord.orders, 0) AS orders,
  CAST(COALESCE(ord.revenue, 0) AS DECIMAL(22,2)) AS revenue
FROM website_sessions s
LEFT JOIN per ON per.website_session_id = s.website_session_id
LEFT JOIN pv f ON f.website_pageview_id = per.first_id
LEFT JOIN ord ON ord.website_session_id = s.website_session_id
