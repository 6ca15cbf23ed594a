-- Gsearch session-order rows with brand and nonbrand flags.
SELECT
  s.website_session_id,
  CAST(month(s.created_at) AS INTEGER) AS month_nr,
  s.utm_campaign,
  o.order_id,
  CASE WHEN lower(trim(s.utm_campaign)) = 'nonbrand' AND o.order_id IS NOT NULL THEN 1 ELSE 0 END AS nonbrand_order,
  CASE WHEN lower(trim(s.utm_campaign)) = 'brand' AND o.order_id IS NOT NULL THEN 1 ELSE 0 END AS brand_order,
  CASE WHEN lower(trim(s.utm_campaign)) = 'nonbrand' THEN 1 ELSE 0 END AS nonbrand_session,
  CASE WHEN lower(trim(s.utm_campaign)) = 'brand' THEN 1 ELSE 0 END AS brand_session
FROM website_sessions s
LEFT JOIN website_orders o ON o.website_session_id = s.website_session_id
WHERE s.created_at < TIMESTAMP '2012-11-27 00:00:00'
  AND lower(trim(s.utm_source)) = 'gsearch'
