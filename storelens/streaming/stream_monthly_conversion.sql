-- Monthly sessions and orders of known sessions, dated by the session.
WITH s AS (
  SELECT strftime(created_at, '%Y-%m') AS year_month, COUNT(*) AS sessions FROM website_sessions GROUP BY 1
), o AS (
  SELECT strftime(s.created_at, '%Y-%m') AS year_month, COUNT(DISTINCT o.order_id) AS orders
  FROM website_orders o JOIN website_sessions s ON s.website_session_id = o.website_session_id
  GROUP BY 1
)
SELECT s.year_month, s.sessions, COALESCE(o.orders, 0) AS orders,
  100.0 * COALESCE(o.orders, 0) / s.sessions AS percentage_cvr_rate
FROM s LEFT JOIN o ON o.year_month = s.year_month
