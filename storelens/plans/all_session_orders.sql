-- Every session before the cutoff with its source and order id.
SELECT
  CAST(month(s.created_at) AS INTEGER) AS month_nr,
  s.website_session_id, s.created_at, s.utm_source, o.order_id
FROM website_sessions s
LEFT JOIN website_orders o ON o.website_session_id = s.website_session_id
WHERE s.created_at < TIMESTAMP '2012-11-27 00:00:00'
