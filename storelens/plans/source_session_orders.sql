-- Gsearch session-order rows before the cutoff.
SELECT
  s.website_session_id, s.created_at, CAST(month(s.created_at) AS INTEGER) AS month, s.utm_source,
  o.order_id, o.items_purchased, o.price_usd, o.cogs_usd
FROM website_sessions s
LEFT JOIN website_orders o ON o.website_session_id = s.website_session_id
WHERE s.created_at < TIMESTAMP '2012-11-27 00:00:00'
  AND lower(trim(s.utm_source)) = 'gsearch'
