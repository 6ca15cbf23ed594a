-- Gsearch nonbrand sessions before the cutoff with order revenue.
SELECT
  CAST(month(s.created_at) AS INTEGER) AS month_nr,
  s.website_session_id, s.created_at, s.utm_source, s.utm_campaign, o.order_id, o.price_usd
FROM website_sessions s
LEFT JOIN website_orders o ON o.website_session_id = s.website_session_id
WHERE s.created_at < TIMESTAMP '2012-11-27 00:00:00'
  AND lower(trim(s.utm_source)) = 'gsearch'
  AND lower(trim(s.utm_campaign)) = 'nonbrand'
