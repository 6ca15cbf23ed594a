-- The twenty hosts bringing the most untagged sessions before the cutoff.
WITH h AS (
  SELECT
    nullif(lower(CASE WHEN contains(s.http_referer, '://')
                      THEN regexp_extract(s.http_referer, '^.*?://([^/?#:]*)', 1)
                      ELSE regexp_extract(s.http_referer, '^([^/?#:]*)', 1) END), '') AS referrer_host,
    COUNT(DISTINCT s.website_session_id) AS sessions,
    COUNT(DISTINCT o.order_id) AS orders
  FROM website_sessions s
  LEFT JOIN website_orders o ON o.website_session_id = s.website_session_id
  WHERE s.created_at < TIMESTAMP '2012-11-27 00:00:00'
    AND nullif(lower(trim(s.utm_source)), '') IS NULL
    AND nullif(s.http_referer, '') IS NOT NULL
  GROUP BY 1
)
SELECT CAST(rank AS INTEGER) AS rank, referrer_host, sessions, orders FROM (
  SELECT row_number() OVER (ORDER BY sessions DESC, referrer_host ASC NULLS LAST) AS rank, * FROM h
) WHERE rank <= 20
