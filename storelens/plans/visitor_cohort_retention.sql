WITH s AS (
  SELECT website_session_id, visitor_id, DATE_TRUNC('month', created_at) AS m,
         DATE_TRUNC('month', MIN(created_at) OVER (PARTITION BY visitor_id)) AS c
  FROM website_sessions JOIN website_session_visitors USING (website_session_id) WHERE visitor_id IS NOT NULL),
sizes AS (SELECT c, COUNT(DISTINCT visitor_id) AS cohort_visitors FROM s GROUP BY c)
SELECT STRFTIME(c, '%Y-%m') AS cohort_month, CAST(DATE_DIFF('month', c, m) AS INT) AS months_since, cohort_visitors,
       COUNT(DISTINCT visitor_id) AS active_visitors, COUNT(DISTINCT visitor_id) / cohort_visitors AS retention_rate,
       COUNT(DISTINCT order_id) AS orders, CAST(COALESCE(SUM(price_usd), 0) AS DECIMAL(22,2)) AS revenue
FROM s JOIN sizes USING (c) LEFT JOIN website_orders USING (website_session_id)
GROUP BY c, m, cohort_visitors
