-- Monthly sessions and orders per paid source, organic and direct.
SELECT
  CAST(month(s.created_at) AS INTEGER) AS month_nr,
  COALESCE(nullif(lower(trim(s.utm_source)), ''),
           CASE WHEN nullif(s.http_referer, '') IS NOT NULL THEN 'organic' END,
           'direct') AS channel,
  COUNT(DISTINCT s.website_session_id) AS sessions,
  COUNT(DISTINCT o.order_id) AS orders
FROM website_sessions s
LEFT JOIN website_orders o ON o.website_session_id = s.website_session_id
WHERE s.created_at < TIMESTAMP '2012-11-27 00:00:00'
GROUP BY 1, 2
