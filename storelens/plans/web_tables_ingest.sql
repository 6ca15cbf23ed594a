-- Rows read, copies dropped, rows quarantined and rows written per raw table.
WITH ids AS (
  SELECT DISTINCT website_session_id FROM website_sessions WHERE website_session_id IS NOT NULL
), s AS (
  SELECT DISTINCT * FROM website_sessions
), p AS (
  SELECT DISTINCT * FROM website_pageviews
), o AS (
  SELECT DISTINCT * FROM website_orders
), sb AS (
  SELECT COUNT(*) AS bad FROM s WHERE website_session_id IS NULL OR created_at IS NULL OR device_type IS NULL
), pb AS (
  SELECT COUNT(*) AS bad FROM p
  WHERE website_pageview_id IS NULL OR created_at IS NULL OR website_session_id IS NULL OR pageview_url IS NULL
     OR website_session_id NOT IN (SELECT website_session_id FROM ids)
), ob AS (
  SELECT COUNT(*) AS bad FROM o
  WHERE order_id IS NULL OR created_at IS NULL OR website_session_id IS NULL OR items_purchased IS NULL
     OR price_usd IS NULL OR website_session_id NOT IN (SELECT website_session_id FROM ids)
)
SELECT 'website_sessions' AS table_name, (SELECT COUNT(*) FROM website_sessions) AS rows_read,
  (SELECT COUNT(*) FROM website_sessions) - (SELECT COUNT(*) FROM s) AS duplicates_dropped,
  (SELECT bad FROM sb) AS rows_quarantined, (SELECT COUNT(*) FROM s) - (SELECT bad FROM sb) AS rows_written
UNION ALL
SELECT 'website_pageviews', (SELECT COUNT(*) FROM website_pageviews),
  (SELECT COUNT(*) FROM website_pageviews) - (SELECT COUNT(*) FROM p),
  (SELECT bad FROM pb), (SELECT COUNT(*) FROM p) - (SELECT bad FROM pb)
UNION ALL
SELECT 'website_orders', (SELECT COUNT(*) FROM website_orders),
  (SELECT COUNT(*) FROM website_orders) - (SELECT COUNT(*) FROM o),
  (SELECT bad FROM ob), (SELECT COUNT(*) FROM o) - (SELECT bad FROM ob)
