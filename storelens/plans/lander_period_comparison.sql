-- Gsearch nonbrand conversion and revenue per session by test period.
WITH rows AS (
  SELECT s.website_session_id, o.order_id, o.price_usd,
    CASE WHEN s.created_at < TIMESTAMP '2012-06-19 00:00:00' THEN 'before_test'
         WHEN s.created_at <= TIMESTAMP '2012-07-29 00:00:00' THEN 'during_test'
         ELSE 'after_test' END AS when_created
  FROM website_sessions s
  LEFT JOIN website_orders o ON o.website_session_id = s.website_session_id
  WHERE s.created_at < TIMESTAMP '2012-11-27 00:00:00'
    AND lower(trim(s.utm_source)) = 'gsearch'
    AND lower(trim(s.utm_campaign)) = 'nonbrand'
), periods AS (
  SELECT when_created,
    COUNT(DISTINCT website_session_id) AS sessions_total,
    COUNT(DISTINCT order_id) AS orders_total,
    SUM(price_usd) AS revenue_total
  FROM rows GROUP BY 1
)
SELECT when_created, sessions_total, orders_total,
  100.0 * orders_total / sessions_total AS cvr_rate_in_percentage,
  CAST(revenue_total AS DOUBLE) / sessions_total AS avg_revenue_per_session,
  CAST(revenue_total AS DECIMAL(22,2)) AS revenue_total
FROM periods
ORDER BY when_created DESC
