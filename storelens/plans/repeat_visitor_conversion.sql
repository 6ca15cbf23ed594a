WITH s AS (
  SELECT website_session_id,
         CASE WHEN visitor_id IS NULL THEN 'unknown'
              WHEN ROW_NUMBER() OVER (PARTITION BY visitor_id ORDER BY created_at, website_session_id) = 1 THEN 'first'
              ELSE 'repeat' END AS visit_type
  FROM website_sessions LEFT JOIN website_session_visitors USING (website_session_id))
SELECT visit_type, COUNT(DISTINCT s.website_session_id) AS sessions, COUNT(DISTINCT order_id) AS orders,
       COUNT(DISTINCT order_id) / COUNT(DISTINCT s.website_session_id) AS conversion_rate,
       CAST(COALESCE(SUM(price_usd), 0) AS DOUBLE) / COUNT(DISTINCT s.website_session_id) AS revenue_per_session
FROM s LEFT JOIN website_orders o ON o.website_session_id = s.website_session_id
GROUP BY visit_type
