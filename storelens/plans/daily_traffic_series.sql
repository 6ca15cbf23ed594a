-- Daily sessions, pageviews, orders and revenue.
WITH sd AS (
  SELECT CAST(s.created_at AS DATE) AS date,
         COUNT(DISTINCT s.website_session_id) AS sessions,
         COUNT(DISTINCT o.order_id) AS orders,
         SUM(o.price_usd) AS revenue
  FROM website_sessions s
  LEFT JOIN website_orders o ON o.website_session_id = s.website_session_id
  GROUP BY 1
), pd AS (
  SELECT CAST(created_at AS DATE) AS date, COUNT(DISTINCT website_pageview_id) AS pageviews
  FROM website_pageviews GROUP BY 1
)
SELECT
  COALESCE(sd.date, pd.date) AS date,
  COALESCE(sd.sessions, 0) AS sessions,
  COALESCE(pd.pageviews, 0) AS pageviews,
  COALESCE(sd.orders, 0) AS orders,
  CAST(COALESCE(sd.revenue, 0) AS DECIMAL(22,2)) AS revenue
FROM sd FULL OUTER JOIN pd ON sd.date = pd.date
