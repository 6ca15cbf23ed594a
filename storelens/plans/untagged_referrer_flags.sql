-- Untagged sessions before the cutoff with search-engine referrer flags.
SELECT
  website_session_id, http_referer,
  CASE WHEN contains(lower(http_referer), 'gsearch') THEN 1 ELSE 0 END AS gsearch_session1,
  CASE WHEN contains(lower(http_referer), 'bsearch') THEN 1 ELSE 0 END AS bsearch_session1
FROM website_sessions
WHERE created_at < TIMESTAMP '2012-11-27 00:00:00'
  AND nullif(lower(trim(utm_source)), '') IS NULL
