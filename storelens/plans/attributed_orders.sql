-- Source credits with each order credited to its session's source.
WITH visits AS (
  SELECT *, COALESCE(lower(trim(utm_source)), '') AS tag, COALESCE(lower(http_referer), '') AS referrer
  FROM website_sessions WHERE created_at < TIMESTAMP '2012-11-27 00:00:00'
)
SELECT CAST(month(v.created_at) AS INTEGER) AS month_nr, v.website_session_id, order_id,
  CAST(tag = 'gsearch' OR tag = '' AND contains(referrer, 'gsearch') AS INTEGER) AS gsearch_total,
  CAST(tag = 'bsearch' OR tag = '' AND contains(referrer, 'bsearch') AS INTEGER) AS bsearch_total,
  CAST(tag = 'socialbook' AS INTEGER) AS socialbook_total,
  CAST(gsearch_total = 1 AND order_id IS NOT NULL AS INTEGER) AS gsearch_order,
  CAST(bsearch_total = 1 AND order_id IS NOT NULL AS INTEGER) AS bsearch_order,
  CAST(socialbook_total = 1 AND order_id IS NOT NULL AS INTEGER) AS socialbook_order
FROM visits v LEFT JOIN website_orders o ON o.website_session_id = v.website_session_id
