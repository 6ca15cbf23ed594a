-- Sessions, orders and conversion by weekday and hour of the session start.
WITH s AS (
  SELECT s.website_session_id, s.created_at, CAST(dayofweek(s.created_at) + 1 AS INTEGER) AS weekday,
    CAST(hour(s.created_at) AS INTEGER) AS hour, COUNT(o.order_id) AS orders
  FROM website_sessions s LEFT JOIN website_orders o ON o.website_session_id = s.website_session_id
  GROUP BY 1, 2, 3, 4
), days AS (
  SELECT weekday, COUNT(DISTINCT CAST(created_at AS DATE)) AS days FROM s GROUP BY 1
)
SELECT s.weekday, s.hour, COUNT(*) AS sessions, CAST(SUM(s.orders) AS BIGINT) AS orders,
  CAST(SUM(s.orders) AS DOUBLE) / COUNT(*) AS conversion_rate,
  CAST(COUNT(*) AS DOUBLE) / MAX(days.days) AS sessions_per_day
FROM s JOIN days ON days.weekday = s.weekday
GROUP BY 1, 2
