-- Weekly gsearch nonbrand sessions and orders by landing page.
WITH seg AS (
  SELECT * FROM website_sessions
  WHERE created_at < TIMESTAMP '2012-11-27 00:00:00'
    AND lower(trim(utm_source)) = 'gsearch'
    AND lower(trim(utm_campaign)) = 'nonbrand'
), firsts AS (
  SELECT s.website_session_id, MIN(p.website_pageview_id) AS first_id
  FROM seg s LEFT JOIN website_pageviews p ON p.website_session_id = s.website_session_id
  GROUP BY 1
), urls AS (
  SELECT DISTINCT website_pageview_id, pageview_url FROM website_pageviews
), landing AS (
  SELECT f.website_session_id, regexp_replace(split_part(lower(u.pageview_url), '?', 1), '/$', '') AS lp
  FROM firsts f LEFT JOIN urls u ON u.website_pageview_id = f.first_id
), weeks AS (
  SELECT CAST(strftime(created_at, '%U') AS INTEGER) AS week_nr, MIN(CAST(created_at AS DATE)) AS week_start_date
  FROM website_sessions
  WHERE created_at < TIMESTAMP '2012-11-27 00:00:00' AND lower(trim(utm_source)) = 'gsearch'
  GROUP BY 1
), agg AS (
  SELECT CAST(strftime(s.created_at, '%U') AS INTEGER) AS week_nr,
    COUNT(DISTINCT CASE WHEN l.lp = '/home' THEN s.website_session_id END) AS home_sessions,
    COUNT(DISTINCT CASE WHEN l.lp = '/lander-1' THEN s.website_session_id END) AS lander_sessions,
    COUNT(DISTINCT CASE WHEN l.lp IS NULL OR l.lp NOT IN ('/home', '/lander-1') THEN s.website_session_id END) AS other_sessions,
    COUNT(DISTINCT CASE WHEN l.lp = '/home' THEN o.order_id END) AS home_orders,
    COUNT(DISTINCT CASE WHEN l.lp = '/lander-1' THEN o.order_id END) AS lander_orders
  FROM seg s
  JOIN landing l ON l.website_session_id = s.website_session_id
  LEFT JOIN website_orders o ON o.website_session_id = s.website_session_id
  GROUP BY 1
)
SELECT a.week_nr, w.week_start_date, a.home_sessions, a.lander_sessions, a.other_sessions, a.home_orders, a.lander_orders
FROM agg a LEFT JOIN weeks w ON w.week_nr = a.week_nr
