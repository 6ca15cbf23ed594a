-- Orders per 100 sessions per month, all traffic before the cutoff.
SELECT
  CAST(month(s.created_at) AS INTEGER) AS month_nr,
  COUNT(DISTINCT s.website_session_id) AS number_of_sessions,
  COUNT(DISTINCT o.order_id) AS number_of_orders,
  100.0 * COUNT(DISTINCT o.order_id) / COUNT(DISTINCT s.website_session_id) AS percentage_cvr_rate
FROM website_sessions s
LEFT JOIN website_orders o ON o.website_session_id = s.website_session_id
WHERE s.created_at < TIMESTAMP '2012-11-27 00:00:00'
GROUP BY 1
