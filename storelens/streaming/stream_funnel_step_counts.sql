-- Daily distinct views and sessions per monitored funnel page.
WITH pv AS (
  SELECT DISTINCT website_pageview_id, created_at, website_session_id,
    regexp_replace(split_part(lower(pageview_url), '?', 1), '/$', '') AS pg
  FROM website_pageviews
)
SELECT CAST(created_at AS DATE) AS view_date, pg AS page,
  COUNT(DISTINCT website_pageview_id) AS views, COUNT(DISTINCT website_session_id) AS sessions
FROM pv
WHERE pg IN ('/home', '/lander-1', '/products', '/the-original-mr-fuzzy', '/cart', '/shipping', '/billing',
             '/billing-2', '/thank-you-for-your-order')
GROUP BY 1, 2
