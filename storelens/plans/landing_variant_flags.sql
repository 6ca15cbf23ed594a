-- Landing URL of each gsearch nonbrand session, flagged home page or lander.
WITH firsts AS (
  SELECT s.website_session_id, MIN(p.website_pageview_id) AS first_pageview_id_seen
  FROM website_sessions s
  LEFT JOIN website_pageviews p ON p.website_session_id = s.website_session_id
  WHERE s.created_at < TIMESTAMP '2012-11-27 00:00:00'
    AND lower(trim(s.utm_source)) = 'gsearch'
    AND lower(trim(s.utm_campaign)) = 'nonbrand'
  GROUP BY 1
), urls AS (
  SELECT DISTINCT website_pageview_id, pageview_url FROM website_pageviews
)
SELECT f.website_session_id, f.first_pageview_id_seen, u.pageview_url,
  CASE WHEN regexp_replace(split_part(lower(u.pageview_url), '?', 1), '/$', '') = '/home' THEN 1 ELSE 0 END AS home_session,
  CASE WHEN regexp_replace(split_part(lower(u.pageview_url), '?', 1), '/$', '') = '/lander-1' THEN 1 ELSE 0 END AS lander_session
FROM firsts f LEFT JOIN urls u ON u.website_pageview_id = f.first_pageview_id_seen
