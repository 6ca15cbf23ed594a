-- Next page after each session's first /products view, and cart reach, per month.
WITH p AS (
  SELECT DISTINCT website_pageview_id, website_session_id,
    regexp_replace(split_part(lower(pageview_url), '?', 1), '/$', '') AS page
  FROM website_pageviews
), firsts AS (
  SELECT website_session_id, MIN(website_pageview_id) AS fp FROM p WHERE page = '/products' GROUP BY 1
), per AS (
  SELECT f.website_session_id,
    MIN(p.website_pageview_id) FILTER (WHERE p.website_pageview_id > f.fp) AS next_id,
    COUNT(*) FILTER (WHERE p.website_pageview_id > f.fp AND p.page = '/cart') AS cart_views
  FROM firsts f JOIN p ON p.website_session_id = f.website_session_id
  GROUP BY 1
), paths AS (
  SELECT strftime(s.created_at, '%Y-%m') AS year_month, n.page AS next_page, per.next_id IS NULL AS exited,
    COUNT(*) AS sessions, COUNT(*) FILTER (WHERE per.cart_views > 0) AS reached_cart
  FROM per
  JOIN website_sessions s ON s.website_session_id = per.website_session_id
  LEFT JOIN (SELECT DISTINCT website_pageview_id, page FROM p) n ON n.website_pageview_id = per.next_id
  GROUP BY 1, 2, 3
)
SELECT year_month, next_page, exited, sessions, reached_cart,
  CAST(sessions AS DOUBLE) / SUM(sessions) OVER (PARTITION BY year_month) AS share,
  CAST(reached_cart AS DOUBLE) / NULLIF(sessions, 0) AS cart_rate
FROM paths
