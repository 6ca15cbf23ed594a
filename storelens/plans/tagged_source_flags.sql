-- Session-order rows before the cutoff with one flag per tagged source.
SELECT
  CAST(month(s.created_at) AS INTEGER) AS month_nr,
  s.website_session_id, s.created_at, s.utm_source, s.utm_campaign, s.device_type, s.http_referer,
  o.order_id,
  CASE WHEN lower(trim(s.utm_source)) = 'gsearch' THEN 1 ELSE 0 END AS gsearch_session,
  CASE WHEN lower(trim(s.utm_source)) = 'bsearch' THEN 1 ELSE 0 END AS bsearch_session,
  CASE WHEN lower(trim(s.utm_source)) = 'socialbook' THEN 1 ELSE 0 END AS socialbook_session
FROM website_sessions s
LEFT JOIN website_orders o ON o.website_session_id = s.website_session_id
WHERE s.created_at < TIMESTAMP '2012-11-27 00:00:00'
