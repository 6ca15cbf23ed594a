-- Gsearch nonbrand session-order rows per month by device, as columns.
WITH f AS (
  SELECT
    CAST(month(s.created_at) AS INTEGER) AS month_nr,
    lower(trim(s.device_type)) AS dev,
    o.order_id
  FROM website_sessions s
  LEFT JOIN website_orders o ON o.website_session_id = s.website_session_id
  WHERE s.created_at < TIMESTAMP '2012-11-27 00:00:00'
    AND lower(trim(s.utm_source)) = 'gsearch'
    AND lower(trim(s.utm_campaign)) = 'nonbrand'
)
SELECT
  month_nr,
  CAST(SUM(CASE WHEN dev = 'mobile' THEN 1 ELSE 0 END) AS BIGINT) AS mobile_sessions,
  CAST(SUM(CASE WHEN dev = 'desktop' THEN 1 ELSE 0 END) AS BIGINT) AS desktop_sessions,
  CAST(SUM(CASE WHEN dev = 'mobile' AND order_id IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS mobile_orders,
  CAST(SUM(CASE WHEN dev = 'desktop' AND order_id IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS desktop_orders
FROM f
GROUP BY 1
