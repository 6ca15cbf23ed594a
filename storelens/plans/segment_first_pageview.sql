-- Lowest pageview id of each gsearch nonbrand session before the cutoff.
SELECT s.website_session_id, MIN(p.website_pageview_id) AS first_pageview_id_seen
FROM website_sessions s
LEFT JOIN website_pageviews p ON p.website_session_id = s.website_session_id
WHERE s.created_at < TIMESTAMP '2012-11-27 00:00:00'
  AND lower(trim(s.utm_source)) = 'gsearch'
  AND lower(trim(s.utm_campaign)) = 'nonbrand'
GROUP BY 1
