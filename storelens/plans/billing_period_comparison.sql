-- All revenue over all billing-page views before and after the launch.
-- A session's views count once for each of its orders, so views and revenue are weighted per session.
WITH views AS (
  SELECT website_session_id,
    COUNT(DISTINCT CASE WHEN page = '/billing' THEN website_pageview_id END) AS old_views,
    COUNT(DISTINCT CASE WHEN page = '/billing-2' THEN website_pageview_id END) AS new_views
  FROM (SELECT *, rtrim(split_part(lower(pageview_url), '?', 1), '/') AS page FROM website_pageviews)
  WHERE created_at < TIMESTAMP '2012-11-27 00:00:00' GROUP BY ALL
), sales AS (
  SELECT website_session_id, COUNT(*) AS orders, SUM(price_usd) AS revenue FROM website_orders GROUP BY ALL
), visits AS (
  SELECT created_at, revenue, COALESCE(old_views, 0) AS old_views, COALESCE(new_views, 0) AS new_views,
    COALESCE(old_views, 0) * COALESCE(orders, 1) AS old_rows, COALESCE(new_views, 0) * COALESCE(orders, 1) AS new_rows
  FROM website_sessions LEFT JOIN views USING (website_session_id) LEFT JOIN sales USING (website_session_id)
  WHERE created_at < TIMESTAMP '2012-11-27 00:00:00'
)
SELECT CASE WHEN created_at < TIMESTAMP '2012-09-10 00:00:00' THEN 'before_test' ELSE 'after_test' END AS when_billed,
  CAST(SUM(revenue * GREATEST(old_views + new_views, 1)) AS DOUBLE) / NULLIF(SUM(old_rows + new_rows), 0) AS revenue_per_billing_page_sessions
FROM visits GROUP BY ALL
