-- Orders of known sessions with the session's channel and device.
SELECT o.order_id, o.website_session_id, s.created_at AS session_created_at,
  COALESCE(nullif(lower(trim(s.utm_source)), ''),
           CASE WHEN nullif(s.http_referer, '') IS NOT NULL THEN 'organic' END, 'direct') AS channel,
  nullif(lower(trim(s.device_type)), '') AS device_type,
  o.price_usd
FROM website_orders o JOIN website_sessions s ON s.website_session_id = o.website_session_id
