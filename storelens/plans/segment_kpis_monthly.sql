-- Monthly KPIs per normalised source, campaign and device.
SELECT
  strftime(s.created_at, '%Y-%m') AS year_month,
  nullif(lower(trim(s.utm_source)), '') AS utm_source,
  nullif(lower(trim(s.utm_campaign)), '') AS utm_campaign,
  nullif(lower(trim(s.device_type)), '') AS device_type,
  COUNT(DISTINCT s.website_session_id) AS sessions,
  COUNT(DISTINCT o.order_id) AS orders,
  CAST(COALESCE(SUM(o.price_usd), 0) AS DECIMAL(22,2)) AS revenue,
  CAST(COUNT(DISTINCT o.order_id) AS DOUBLE) / COUNT(DISTINCT s.website_session_id) AS conversion_rate
FROM website_sessions s
LEFT JOIN website_orders o ON o.website_session_id = s.website_session_id
GROUP BY 1, 2, 3, 4
