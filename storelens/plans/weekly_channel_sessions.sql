-- Weekly sessions and orders per channel with calendar year.
SELECT
  CAST(year(s.created_at) AS INTEGER) AS year,
  CAST(strftime(s.created_at, '%U') AS INTEGER) AS week_nr,
  COALESCE(nullif(lower(trim(s.utm_source)), ''),
           CASE WHEN nullif(s.http_referer, '') IS NOT NULL THEN 'organic' END,
           'direct') AS channel,
  COUNT(DISTINCT s.website_session_id) AS sessions,
  COUNT(DISTINCT o.order_id) AS orders
FROM website_sessions s
LEFT JOIN website_orders o ON o.website_session_id = s.website_session_id
GROUP BY 1, 2, 3
