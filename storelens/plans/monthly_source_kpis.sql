-- Monthly gsearch KPIs before the cutoff, over session-order rows.
WITH so AS (
  SELECT s.website_session_id, s.created_at, o.order_id, o.items_purchased, o.price_usd, o.cogs_usd
  FROM website_sessions s
  LEFT JOIN website_orders o ON o.website_session_id = s.website_session_id
  WHERE s.created_at < TIMESTAMP '2012-11-27 00:00:00'
    AND lower(trim(s.utm_source)) = 'gsearch'
)
SELECT
  CAST(month(created_at) AS INTEGER) AS month,
  COUNT(DISTINCT website_session_id) AS number_of_sessions,
  COUNT(DISTINCT order_id) AS number_of_orders,
  CAST(SUM(items_purchased) AS BIGINT) AS number_of_sold_products,
  CAST(SUM(price_usd) AS DECIMAL(22,2)) AS total_revenue,
  CAST(SUM(cogs_usd) AS DECIMAL(22,2)) AS total_cogs,
  CAST(SUM(price_usd) - SUM(cogs_usd) AS DOUBLE) / NULLIF(CAST(SUM(price_usd) AS DOUBLE), 0) AS avg_margin,
  CAST(SUM(price_usd) AS DOUBLE) / NULLIF(COUNT(DISTINCT order_id), 0) AS avg_order_value
FROM so
GROUP BY 1
