-- Session x order x billing-view rows before the cutoff with variant markers.
WITH ex AS (
  SELECT DISTINCT website_pageview_id, website_session_id,
    regexp_replace(split_part(lower(pageview_url), '?', 1), '/$', '') AS pg
  FROM website_pageviews
  WHERE created_at < TIMESTAMP '2012-11-27 00:00:00'
    AND regexp_replace(split_part(lower(pageview_url), '?', 1), '/$', '') IN ('/billing', '/billing-2')
), detail AS (
  SELECT
    CAST(month(s.created_at) AS INTEGER) AS month_nr,
    CAST(strftime(s.created_at, '%U') AS INTEGER) AS week_nr,
    s.created_at,
    CASE WHEN s.created_at < TIMESTAMP '2012-09-10 00:00:00' THEN 'before_test' ELSE 'after_test' END AS when_billed,
    s.website_session_id, o.order_id, o.price_usd,
    ex.pg AS billing_page_version,
    CASE WHEN ex.pg = '/billing' THEN 1 END AS billing_v1,
    CASE WHEN ex.pg = '/billing-2' THEN 1 END AS billing_v2,
    CASE WHEN ex.pg = '/billing' THEN o.price_usd END AS billing_1_revenue,
    CASE WHEN ex.pg = '/billing-2' THEN o.price_usd END AS billing_2_revenue
  FROM website_sessions s
  LEFT JOIN website_orders o ON o.website_session_id = s.website_session_id
  LEFT JOIN ex ON ex.website_session_id = s.website_session_id
  WHERE s.created_at < TIMESTAMP '2012-11-27 00:00:00'
)
SELECT * FROM detail
