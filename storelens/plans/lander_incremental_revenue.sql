-- Revenue earned by the landing-page test.
WITH seg AS (
  SELECT * FROM website_sessions
  WHERE created_at < TIMESTAMP '2012-11-27 00:00:00'
    AND lower(trim(utm_source)) = 'gsearch'
    AND lower(trim(utm_campaign)) = 'nonbrand'
), firsts AS (
  SELECT s.website_session_id, MIN(p.website_pageview_id) AS first_id
  FROM seg s LEFT JOIN website_pageviews p ON p.website_session_id = s.website_session_id
  GROUP BY 1
), urls AS (
  SELECT DISTINCT website_pageview_id, pageview_url FROM website_pageviews
), rows AS (
  SELECT s.website_session_id, s.created_at, o.order_id, o.price_usd,
    regexp_replace(split_part(lower(u.pageview_url), '?', 1), '/$', '') AS landing
  FROM seg s
  JOIN firsts f ON f.website_session_id = s.website_session_id
  LEFT JOIN urls u ON u.website_pageview_id = f.first_id
  LEFT JOIN website_orders o ON o.website_session_id = s.website_session_id
), agg AS (
  SELECT
    CAST(COUNT(DISTINCT CASE WHEN landing = '/home' AND created_at BETWEEN TIMESTAMP '2012-06-19 00:00:00' AND TIMESTAMP '2012-07-29 00:00:00' THEN order_id END) AS DOUBLE)
      / NULLIF(COUNT(DISTINCT CASE WHEN landing = '/home' AND created_at BETWEEN TIMESTAMP '2012-06-19 00:00:00' AND TIMESTAMP '2012-07-29 00:00:00' THEN website_session_id END), 0) AS control_cvr,
    CAST(COUNT(DISTINCT CASE WHEN landing = '/lander-1' AND created_at BETWEEN TIMESTAMP '2012-06-19 00:00:00' AND TIMESTAMP '2012-07-29 00:00:00' THEN order_id END) AS DOUBLE)
      / NULLIF(COUNT(DISTINCT CASE WHEN landing = '/lander-1' AND created_at BETWEEN TIMESTAMP '2012-06-19 00:00:00' AND TIMESTAMP '2012-07-29 00:00:00' THEN website_session_id END), 0) AS variant_cvr,
    COUNT(DISTINCT CASE WHEN created_at > TIMESTAMP '2012-07-29 00:00:00' THEN website_session_id END) AS sessions_since,
    CAST(SUM(CASE WHEN created_at > TIMESTAMP '2012-07-29 00:00:00' THEN price_usd END) AS DOUBLE)
      / NULLIF(COUNT(DISTINCT CASE WHEN created_at > TIMESTAMP '2012-07-29 00:00:00' THEN order_id END), 0) AS aov
  FROM rows
)
SELECT control_cvr, variant_cvr, sessions_since,
  (variant_cvr - control_cvr) * sessions_since AS incremental_orders,
  (variant_cvr - control_cvr) * sessions_since * aov AS incremental_revenue
FROM agg
