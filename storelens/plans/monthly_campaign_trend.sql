-- Distinct gsearch sessions and orders per normalised campaign and month.
SELECT
  nullif(lower(trim(s.utm_campaign)), '') AS utm_campaign,
  CAST(month(s.created_at) AS INTEGER) AS month,
  COUNT(DISTINCT s.website_session_id) AS number_of_sessions,
  COUNT(DISTINCT o.order_id) AS number_of_orders
FROM website_sessions s
LEFT JOIN website_orders o ON o.website_session_id = s.website_session_id
WHERE s.created_at < TIMESTAMP '2012-11-27 00:00:00'
  AND lower(trim(s.utm_source)) = 'gsearch'
GROUP BY 1, 2
