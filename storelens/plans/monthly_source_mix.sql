-- Monthly session-order rows per source, untagged search credited by referrer.
WITH rows AS (
  SELECT
    CAST(month(s.created_at) AS INTEGER) AS month_nr,
    o.order_id,
    nullif(lower(trim(s.utm_source)), '') AS src,
    lower(s.http_referer) AS ref
  FROM website_sessions s
  LEFT JOIN website_orders o ON o.website_session_id = s.website_session_id
  WHERE s.created_at < TIMESTAMP '2012-11-27 00:00:00'
), credit AS (
  SELECT month_nr, order_id,
    (CASE WHEN src = 'gsearch' THEN 1 ELSE 0 END)
      + (CASE WHEN src IS NULL AND contains(ref, 'gsearch') THEN 1 ELSE 0 END) AS g,
    (CASE WHEN src = 'bsearch' THEN 1 ELSE 0 END)
      + (CASE WHEN src IS NULL AND contains(ref, 'bsearch') THEN 1 ELSE 0 END) AS b,
    CASE WHEN src = 'socialbook' THEN 1 ELSE 0 END AS so
  FROM rows
)
SELECT month_nr,
  CAST(SUM(g) AS BIGINT) AS gsearch_sessions,
  CAST(SUM(b) AS BIGINT) AS bsearch_sessions,
  CAST(SUM(so) AS BIGINT) AS socialbook_sessions,
  CAST(SUM(CASE WHEN g = 1 AND order_id IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS gsearch_orders,
  CAST(SUM(CASE WHEN b = 1 AND order_id IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS bsearch_orders,
  CAST(SUM(CASE WHEN so = 1 AND order_id IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS socialbook_orders
FROM credit
GROUP BY 1
