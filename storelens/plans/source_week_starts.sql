-- First observed date of a gsearch session per Sunday-based week number.
SELECT CAST(strftime(created_at, '%U') AS INTEGER) AS week_nr, MIN(CAST(created_at AS DATE)) AS week_start_date
FROM website_sessions
WHERE created_at < TIMESTAMP '2012-11-27 00:00:00' AND lower(trim(utm_source)) = 'gsearch'
GROUP BY 1
