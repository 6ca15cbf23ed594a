WITH v AS (
  SELECT s.website_session_id AS id, s.created_at, w.visitor_id,
         COALESCE(NULLIF(LOWER(TRIM(s.utm_source)), ''), CASE WHEN s.http_referer <> '' THEN 'organic' ELSE 'direct' END) AS channel
  FROM website_sessions s LEFT JOIN website_session_visitors w USING (website_session_id)),
touches AS (
  SELECT o.order_id, o.price_usd, o.website_session_id = b.id AS own, b.channel,
         ROW_NUMBER() OVER (PARTITION BY o.order_id ORDER BY b.created_at, b.id) AS n,
         COUNT(*) OVER (PARTITION BY o.order_id) AS touches
  FROM website_orders o JOIN v a ON a.id = o.website_session_id
  JOIN v b ON b.id = a.id OR (b.visitor_id = a.visitor_id AND (b.created_at, b.id) < (a.created_at, a.id))),
credit AS (
  SELECT channel, SUM(price_usd) FILTER (n = 1) AS first_touch, SUM(price_usd) FILTER (own) AS last_touch,
         SUM(CAST(price_usd AS DOUBLE) / touches) AS linear
  FROM touches GROUP BY channel)
SELECT channel, COUNT(*) AS sessions, CAST(COALESCE(ANY_VALUE(first_touch), 0) AS DECIMAL(22,2)) AS first_touch_revenue,
       CAST(COALESCE(ANY_VALUE(last_touch), 0) AS DECIMAL(22,2)) AS last_touch_revenue, COALESCE(ANY_VALUE(linear), 0) AS linear_revenue
FROM v LEFT JOIN credit USING (channel) GROUP BY channel
