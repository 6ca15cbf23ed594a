-- Distinct sessions reaching each funnel step per landing page in the window.
WITH win AS (
  SELECT * FROM website_sessions
  WHERE created_at BETWEEN TIMESTAMP '2012-06-19 00:00:00' AND TIMESTAMP '2012-07-28 00:00:00'
), pv AS (
  SELECT DISTINCT website_pageview_id, website_session_id,
    regexp_replace(split_part(lower(pageview_url), '?', 1), '/$', '') AS pg
  FROM website_pageviews
), firsts AS (
  SELECT s.website_session_id, MIN(p.website_pageview_id) AS first_id
  FROM win s LEFT JOIN pv p ON p.website_session_id = s.website_session_id GROUP BY 1
), per AS (
  SELECT s.website_session_id, fp.pg AS landing_page,
    MAX(CASE WHEN p.pg = '/products' THEN 1 ELSE 0 END) AS pr,
    MAX(CASE WHEN p.pg = '/the-original-mr-fuzzy' THEN 1 ELSE 0 END) AS mf,
    MAX(CASE WHEN p.pg = '/cart' THEN 1 ELSE 0 END) AS ca,
    MAX(CASE WHEN p.pg = '/shipping' THEN 1 ELSE 0 END) AS sh,
    MAX(CASE WHEN p.pg IN ('/billing', '/billing-2') THEN 1 ELSE 0 END) AS bi,
    MAX(CASE WHEN p.pg = '/thank-you-for-your-order' THEN 1 ELSE 0 END) AS ty
  FROM win s
  JOIN firsts f ON f.website_session_id = s.website_session_id
  LEFT JOIN pv fp ON fp.website_pageview_id = f.first_id
  LEFT JOIN pv p ON p.website_session_id = s.website_session_id
  GROUP BY 1, 2
)
SELECT landing_page, COUNT(*) AS sessions,
  CAST(SUM(pr) AS BIGINT) AS products_sessions, CAST(SUM(mf) AS BIGINT) AS mrfuzzy_sessions,
  CAST(SUM(ca) AS BIGINT) AS cart_sessions, CAST(SUM(sh) AS BIGINT) AS shipping_sessions,
  CAST(SUM(bi) AS BIGINT) AS billing_sessions, CAST(SUM(ty) AS BIGINT) AS thank_you_sessions
FROM per GROUP BY 1
