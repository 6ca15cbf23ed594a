-- Revenue per billing-page view per variant and in total, per week.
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
), weeks AS (
  SELECT CAST(strftime(created_at, '%U') AS INTEGER) AS week_nr, SUM(old_rows) AS old_rows, SUM(new_rows) AS new_rows,
    SUM(old_views * revenue) FILTER (old_views > 0) AS old_revenue, SUM(new_views * revenue) FILTER (new_views > 0) AS new_revenue
  FROM visits GROUP BY ALL
)
SELECT week_nr, (SELECT MIN(CAST(created_at AS DATE)) FROM website_sessions WHERE CAST(strftime(created_at, '%U') AS INTEGER) = week_nr) AS first_day_of_week,
  CAST(old_revenue AS DOUBLE) / NULLIF(old_rows, 0) AS revenue_per_billing1_session, CAST(new_revenue AS DOUBLE) / NULLIF(new_rows, 0) AS revenue_per_billing2_session,
  CAST(old_revenue + new_revenue AS DOUBLE) / NULLIF(old_rows + new_rows, 0) AS revenue_per_billing_total
FROM weeks ORDER BY week_nr
