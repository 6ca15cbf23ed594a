-- Distinct views of either billing page before the cutoff.
SELECT pg AS pageview_url, website_session_id FROM (
  SELECT DISTINCT website_pageview_id, website_session_id,
    regexp_replace(split_part(lower(pageview_url), '?', 1), '/$', '') AS pg
  FROM website_pageviews
  WHERE created_at < TIMESTAMP '2012-11-27 00:00:00'
) WHERE pg IN ('/billing', '/billing-2')
