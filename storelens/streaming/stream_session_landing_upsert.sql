-- One row per session seen in the pageview feed: first view, landing page, views, last activity.
WITH pv AS (
  SELECT DISTINCT website_pageview_id, created_at, website_session_id,
    regexp_replace(split_part(lower(pageview_url), '?', 1), '/$', '') AS pg
  FROM website_pageviews
)
SELECT website_session_id, MIN(website_pageview_id) AS first_pageview_id,
  arg_min(pg, website_pageview_id) AS landing_page, COUNT(*) AS pageviews, MAX(created_at) AS last_seen_at
FROM pv GROUP BY 1
