WITH sold AS (
  SELECT STRFTIME(o.created_at, '%Y-%m') AS year_month, NULLIF(LOWER(TRIM(i.product_name)), '') AS product, i.price_usd,
         (SELECT SUM(refund_usd) FROM (SELECT DISTINCT * FROM website_refunds) r WHERE r.order_item_id = i.order_item_id) AS refunded
  FROM website_order_items i JOIN website_orders o USING (order_id))
SELECT year_month, product, COUNT(*) AS items_sold, CAST(SUM(price_usd) AS DECIMAL(22,2)) AS gross_revenue,
       COUNT(refunded) AS refunded_items, CAST(COALESCE(SUM(refunded), 0) AS DECIMAL(22,2)) AS refunds,
       CAST(SUM(price_usd) - COALESCE(SUM(refunded), 0) AS DECIMAL(22,2)) AS net_revenue, COUNT(refunded) / COUNT(*) AS refund_rate
FROM sold GROUP BY year_month, product
