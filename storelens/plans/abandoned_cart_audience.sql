WITH views AS (
  SELECT website_session_id, RTRIM(SPLIT_PART(LOWER(pageview_url), '?', 1), '/') AS page FROM website_pageviews),
carts AS (
  SELECT website_session_id, MAX(CASE page WHEN '/cart' THEN 4 WHEN '/shipping' THEN 5 ELSE 6 END) AS furthest_step
  FROM views WHERE page IN ('/cart', '/shipping', '/billing', '/billing-2') GROUP BY ALL),
s AS (
  SELECT visitor_id, website_session_id, created_at, furthest_step,
         ROW_NUMBER() OVER (PARTITION BY visitor_id ORDER BY created_at, website_session_id) AS n,
         website_session_id IN (SELECT website_session_id FROM website_orders) AS ordered
  FROM website_sessions JOIN website_session_visitors USING (website_session_id) LEFT JOIN carts USING (website_session_id)
  WHERE visitor_id IS NOT NULL),
v AS (SELECT visitor_id, MAX(n) FILTER (furthest_step IS NOT NULL) AS cart, MAX(n) FILTER (ordered) AS ordered, MAX(n) AS visits FROM s GROUP BY ALL)
SELECT visitor_id, website_session_id, created_at, furthest_step, visits - cart AS later_sessions
FROM v JOIN s USING (visitor_id) WHERE n = cart AND COALESCE(v.ordered, 0) < cart
