-- Gsearch nonbrand session-order rows with device flags.
SELECT
  CAST(month(s.created_at) AS INTEGER) AS month_nr,
  s.website_session_id, s.created_at, s.utm_source, s.utm_campaign, s.device_type,
  o.order_id,
  CASE WHEN lower(trim(s.device_type)) = 'mobile' THEN 1 ELSE 0 END AS mobile_session,
  CASE WHEN lower(trim(s.device_type)) = 'desktop' THEN 1 ELSE 0 END AS desktop_session,
  CASE WHEN lower(trim(s.device_type)) = 'mobile' AND o.order_id IS NOT NULL THEN 1 ELSE 0 END AS mobile_order,
  CASE WHEN lower(trim(s.device_type)) = 'desktop' AND o.order_id IS NOT NULL THEN 1 ELSE 0 END AS desktop_order
FROM website_sessions s
LEFT JOIN website_orders o ON o.website_session_id = s.website_session_id
WHERE s.created_at < TIMESTAMP '2012-11-27 00:00:00'
  AND lower(trim(s.utm_source)) = 'gsearch'
  AND lower(trim(s.utm_campaign)) = 'nonbrand'
