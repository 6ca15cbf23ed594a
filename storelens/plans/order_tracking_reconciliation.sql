WITH seen AS (
  SELECT website_session_id, MIN(created_at) AS viewed_at FROM website_pageviews
  WHERE RTRIM(SPLIT_PART(LOWER(pageview_url), '?', 1), '/') = '/thank-you-for-your-order' GROUP BY ALL),
ids AS (SELECT website_session_id FROM seen UNION SELECT website_session_id FROM website_orders),
sales AS (
  SELECT website_session_id, MIN(o.created_at) AS ordered_at, ANY_VALUE(viewed_at) AS viewed_at, SUM(price_usd) AS revenue
  FROM ids LEFT JOIN seen USING (website_session_id) LEFT JOIN website_orders o USING (website_session_id) GROUP BY ALL)
SELECT CAST(COALESCE(ordered_at, viewed_at) AS DATE) AS sale_date,
       COUNT(*) FILTER (ordered_at IS NOT NULL AND viewed_at IS NOT NULL) AS matched_sales,
       COUNT(*) FILTER (viewed_at IS NULL) AS booked_only_sales,
       COUNT(*) FILTER (ordered_at IS NULL) AS tracked_only_sales,
       CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(22,2)) AS booked_revenue,
       CAST(COALESCE(SUM(revenue) FILTER (viewed_at IS NULL), 0) AS DECIMAL(22,2)) AS untracked_revenue
FROM sales GROUP BY ALL
