-- Per billing page during the test: viewing sessions, their orders and conversion.
WITH seg AS (
  SELECT website_session_id FROM website_sessions
  WHERE created_at >= TIMESTAMP '2012-09-10 00:00:00' AND created_at < TIMESTAMP '2012-11-11 00:00:00'
), saw AS (
  SELECT DISTINCT p.website_session_id, regexp_replace(split_part(lower(p.pageview_url), '?', 1), '/$', '') AS billing_page
  FROM website_pageviews p JOIN seg ON seg.website_session_id = p.website_session_id
  WHERE regexp_replace(split_part(lower(p.pageview_url), '?', 1), '/$', '') IN ('/billing', '/billing-2')
)
SELECT saw.billing_page,
  COUNT(DISTINCT saw.website_session_id) AS billing_sessions,
  COUNT(DISTINCT o.order_id) AS orders,
  COUNT(DISTINCT CASE WHEN o.order_id IS NOT NULL THEN saw.website_session_id END) AS ordering_sessions,
  CAST(COUNT(DISTINCT CASE WHEN o.order_id IS NOT NULL THEN saw.website_session_id END) AS DOUBLE)
    / COUNT(DISTINCT saw.website_session_id) AS conversion_rate,
  CAST(COALESCE(SUM(o.price_usd), 0) AS DOUBLE) / COUNT(DISTINCT saw.website_session_id) AS revenue_per_billing_session
FROM saw LEFT JOIN website_orders o ON o.website_session_id = saw.website_session_id
GROUP BY 1
