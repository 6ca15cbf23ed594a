-- Conversion per calendar year and month over all sessions.
SELECT
  strftime(s.created_at, '%Y-%m') AS year_month,
  COUNT(DISTINCT s.website_session_id) AS sessions,
  COUNT(DISTINCT o.order_id) AS orders,
  COUNT(DISTINCT CASE WHEN o.order_id IS NOT NULL THEN s.website_session_id END) AS converted_sessions,
  100.0 * COUNT(DISTINCT o.order_id) / COUNT(DISTINCT s.website_session_id) AS percentage_cvr_rate
FROM website_sessions s
LEFT JOIN website_orders o ON o.website_session_id = s.website_session_id
GROUP BY 1
