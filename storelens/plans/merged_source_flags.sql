-- Tag flags beside referrer flags of untagged sessions.
WITH visits AS (
  SELECT *, COALESCE(lower(trim(utm_source)), '') AS tag, COALESCE(lower(http_referer), '') AS referrer
  FROM website_sessions WHERE created_at < TIMESTAMP '2012-11-27 00:00:00'
)
SELECT CAST(month(v.created_at) AS INTEGER) AS month_nr, v.website_session_id, order_id, utm_source,
  CAST(tag = 'gsearch' AS INTEGER) AS gsearch_session,
  CAST(tag = 'bsearch' AS INTEGER) AS bsearch_session,
  CAST(tag = 'socialbook' AS INTEGER) AS socialbook_session,
  CASE tag WHEN '' THEN CAST(contains(referrer, 'gsearch') AS INTEGER) END AS gsearch_session1,
  CASE tag WHEN '' THEN CAST(contains(referrer, 'bsearch') AS INTEGER) END AS bsearch_session1
FROM visits v LEFT JOIN website_orders o ON o.website_session_id = v.website_session_id
