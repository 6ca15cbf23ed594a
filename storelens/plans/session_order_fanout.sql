-- Known sessions with two or more orders.
SELECT
  s.website_session_id, s.created_at,
  COUNT(DISTINCT o.order_id) AS orders,
  CAST(SUM(o.price_usd) AS DECIMAL(22,2)) AS revenue,
  MIN(o.order_id) AS first_order_id
FROM website_orders o
JOIN website_sessions s ON s.website_session_id = o.website_session_id
GROUP BY 1, 2
HAVING COUNT(DISTINCT o.order_id) >= 2
