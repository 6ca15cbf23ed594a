-- Working table of the landing-page test.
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
  SELECT f.website_session_id, u.pageview_url AS first_page_seen,
    CASE WHEN regexp_replace(split_part(lower(u.pageview_url), '?', 1), '/$', '') = '/home' THEN 1 ELSE 0 END AS home_session,
    CASE WHEN regexp_replace(split_part(lower(u.pageview_url), '?', 1), '/$', '') = '/lander-1' THEN 1 ELSE 0 END AS lander_session
  FROM firsts f LEFT JOIN urls u ON u.website_pageview_id = f.first_id
), weeks AS (
  SELECT CAST(strftime(created_at, '%U') AS INTEGER) AS week_nr, MIN(CAST(created_at AS DATE)) AS week_start_date
  FROM website_sessions
  WHERE created_at < TIMESTAMP '2012-11-27 00:00:00' AND lower(trim(utm_source)) = 'gsearch'
  GROUP BY 1
)
SELECT
  CAST(month(s.created_at) AS INTEGER) AS month_nr,
  CAST(strftime(s.created_at, '%U') AS INTEGER) AS week_nr,
  w.week_start_date,
  s.website_session_id, s.created_at, s.utm_source, s.utm_campaign,
  l.first_page_seen, l.home_session, l.lander_session,
  o.order_id, o.price_usd
FROM seg s
LEFT JOIN website_orders o ON o.website_session_id = s.website_session_id
LEFT JOIN landing l ON l.website_session_id = s.website_session_id
LEFT JOIN weeks w ON w.week_nr = CAST(strftime(s.created_at, '%U') AS INTEGER)
