-- Step-to-step click-through fractions per landing page.
WITH win AS (
  SELECT * FROM website_sessions
  WHERE created_at BETWEEN TIMESTAMP '2012-06-19 00:00:00' AND TIMESTAMP '2012-07-28 00:00:00'
), firsts AS (
  SELECT s.website_session_id, MIN(p.website_pageview_id) AS first_pageview_id
  FROM win s LEFT JOIN website_pageviews p ON p.website_session_id = s.website_session_id
  GROUP BY 1
), pv AS (
  SELECT DISTINCT website_pageview_id, website_session_id, pageview_url FROM website_pageviews
), rows AS (
  SELECT s.website_session_id, fu.pageview_url AS first_page_seen, p.website_pageview_id, p.pageview_url,
    s.created_at, o.order_id,
    regexp_replace(split_part(lower(p.pageview_url), '?', 1), '/$', '') AS pg
  FROM win s
  JOIN firsts f ON f.website_session_id = s.website_session_id
  LEFT JOIN pv fu ON fu.website_pageview_id = f.first_pageview_id
  LEFT JOIN website_orders o ON o.website_session_id = s.website_session_id
  LEFT JOIN pv p ON p.website_session_id = s.website_session_id
), flagged AS (
  SELECT website_session_id, first_page_seen, website_pageview_id, pageview_url, created_at, order_id,
    CASE WHEN pg IN ('/home', '/lander-1') THEN 1 ELSE 0 END AS homepage_view,
    CASE WHEN pg = '/products' THEN 1 ELSE 0 END AS products_view,
    CASE WHEN pg = '/the-original-mr-fuzzy' THEN 1 ELSE 0 END AS mrfuzzy_view,
    CASE WHEN pg = '/cart' THEN 1 ELSE 0 END AS cart_view,
    CASE WHEN pg = '/shipping' THEN 1 ELSE 0 END AS shipping_view,
    CASE WHEN pg = '/billing' THEN 1 ELSE 0 END AS billing_view,
    CASE WHEN pg = '/thank-you-for-your-order' THEN 1 ELSE 0 END AS thank_you_view
  FROM rows
), counts AS (
  SELECT regexp_replace(split_part(lower(first_page_seen), '?', 1), '/$', '') AS first_page_seen,
    CAST(SUM(homepage_view) AS BIGINT) AS h, CAST(SUM(products_view) AS BIGINT) AS p,
    CAST(SUM(mrfuzzy_view) AS BIGINT) AS m, CAST(SUM(cart_view) AS BIGINT) AS c,
    CAST(SUM(shipping_view) AS BIGINT) AS s, CAST(SUM(billing_view) AS BIGINT) AS b,
    CAST(SUM(thank_you_view) AS BIGINT) AS t
  FROM flagged GROUP BY 1
)
SELECT first_page_seen,
  CAST(p AS DOUBLE) / NULLIF(h, 0) AS clicked_to_products,
  CAST(m AS DOUBLE) / NULLIF(p, 0) AS clicked_to_mr_fuzzy,
  CAST(c AS DOUBLE) / NULLIF(m, 0) AS clicked_to_cart,
  CAST(s AS DOUBLE) / NULLIF(c, 0) AS clicked_to_shipping,
  CAST(b AS DOUBLE) / NULLIF(s, 0) AS clicked_to_billing,
  CAST(t AS DOUBLE) / NULLIF(b, 0) AS clicked_to_finish_order
FROM counts
