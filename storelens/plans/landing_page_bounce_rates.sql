-- Sessions per landing page and week that view a single distinct page.
WITH pv AS (
  SELECT DISTINCT website_pageview_id, website_session_id, pageview_url FROM website_pageviews
), per AS (
  SELECT website_session_id, MIN(website_pageview_id) AS first_id, COUNT(*) AS n FROM pv GROUP BY 1
)
SELECT CAST(year(s.created_at) AS INTEGER) AS year, CAST(strftime(s.created_at, '%U') AS INTEGER) AS week_nr,
  regexp_replace(split_part(lower(f.pageview_url), '?', 1), '/$', '') AS landing_page,
  COUNT(*) AS sessions, COUNT(*) FILTER (WHERE per.n = 1) AS bounced_sessions,
  CAST(COUNT(*) FILTER (WHERE per.n = 1) AS DOUBLE) / COUNT(*) AS bounce_rate
FROM website_sessions s
JOIN per ON per.website_session_id = s.website_session_id
JOIN pv f ON f.website_pageview_id = per.first_id
GROUP BY 1, 2, 3
