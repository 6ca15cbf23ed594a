-- First pageview, time and session of each tested page.
WITH v AS (
  SELECT DISTINCT website_pageview_id, created_at, website_session_id,
    regexp_replace(split_part(lower(pageview_url), '?', 1), '/$', '') AS pg
  FROM website_pageviews
)
SELECT pg AS pageview_url,
  MIN(website_pageview_id) AS first_pageview_id,
  arg_min(created_at, website_pageview_id) AS first_seen_at,
  arg_min(website_session_id, website_pageview_id) AS website_session_id
FROM v WHERE pg IN ('/lander-1', '/billing-2')
GROUP BY 1
