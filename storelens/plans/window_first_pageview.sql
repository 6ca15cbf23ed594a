-- Lowest pageview id of every session started in the funnel window.
WITH win AS (
  SELECT * FROM website_sessions
  WHERE created_at BETWEEN TIMESTAMP '2012-06-19 00:00:00' AND TIMESTAMP '2012-07-28 00:00:00'
), firsts AS (
  SELECT s.website_session_id, MIN(p.website_pageview_id) AS first_pageview_id
  FROM win s LEFT JOIN website_pageviews p ON p.website_session_id = s.website_session_id
  GROUP BY 1
), urls AS (
  SELECT DISTINCT website_pageview_id, pageview_url FROM website_pageviews
)
SELECT website_session_id, first_pageview_id FROM firsts
