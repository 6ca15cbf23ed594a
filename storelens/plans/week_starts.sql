-- First observed session date of each Sunday-based week number.
SELECT CAST(strftime(created_at, '%U') AS INTEGER) AS week_nr, MIN(CAST(created_at AS DATE)) AS first_day_of_week
FROM website_sessions GROUP BY 1
