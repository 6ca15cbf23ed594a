-- Brand and nonbrand gsearch session-order rows per month, as columns.
WITH f AS (
  SELECT
    CAST(month(s.created_at) AS INTEGER) AS month_nr,
    lower(trim(s.utm_campaign)) AS camp,
    o.order_id
  FROM website_sessions s
  LEFT JOIN website_orders o ON o.website_session_id = s.website_session_id
  WHERE s.created_at < TIMESTAMP '2012-11-27 00:00:00'
    AND lower(trim(s.utm_source)) = 'gsearch'
)
SELECT
  month_nr,
  CAST(SUM(CASE WHEN camp = 'nonbrand' AND order_id IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS nonbrand_orders,
  CAST(SUM(CASE WHEN camp = 'brand' AND order_id IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS brand_orders,
  CAST(SUM(CASE WHEN camp = 'nonbrand' THEN 1 ELSE 0 END) AS BIGINT) AS nonbrand_sessions,
  CAST(SUM(CASE WHEN camp = 'brand' THEN 1 ELSE 0 END) AS BIGINT) AS brand_sessions
FROM f
GROUP BY 1
