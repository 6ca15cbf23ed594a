-- Lift of conversion and revenue per session after the test against before.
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
), r AS (
  SELECT
    MAX(CASE WHEN when_created = 'after_test' THEN CAST(orders_total AS DOUBLE) / NULLIF(sessions_total, 0) END) AS a_cvr,
    MAX(CASE WHEN when_created = 'before_test' THEN CAST(orders_total AS DOUBLE) / NULLIF(sessions_total, 0) END) AS b_cvr,
    MAX(CASE WHEN when_created = 'after_test' THEN CAST(revenue_total AS DOUBLE) / NULLIF(sessions_total, 0) END) AS a_rps,
    MAX(CASE WHEN when_created = 'before_test' THEN CAST(revenue_total AS DOUBLE) / NULLIF(sessions_total, 0) END) AS b_rps
  FROM periods
)
SELECT a_cvr / NULLIF(b_cvr, 0) - 1 AS cvr_lift, a_rps / NULLIF(b_rps, 0) - 1 AS revenue_per_session_lift FROM r
