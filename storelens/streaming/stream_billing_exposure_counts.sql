-- Monthly distinct views and sessions per billing page, by the view's own month.
WITH pv AS (
  SELECT DISTINCT website_pageview_id, created_at, website_session_id,
    regexp_replace(split_part(lower(pageview_url), '?', 1), '/$', '') AS pg
  FROM website_pageviews
)
SELECT strftime(created_at, '%Y-%m') AS year_month, pg AS billing_page,
  COUNT(DISTINCT website_pageview_id) AS views, COUNT(DISTINCT website_session_id) AS sessions
FROM pv WHERE pg IN ('/billing', '/billing-2')
GROUP BY 1, 2
