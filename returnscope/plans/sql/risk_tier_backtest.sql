-- Returns of a month by the risk tier that buyers had when it began: each
-- person and month looks back at the person's earlier items one by one.
WITH items AS (
  SELECT d.*, date_trunc('month', order_date) AS month,
         (SELECT min(r.ingested_at) FROM return_requests r
          WHERE r.order_id = d.order_id AND r.order_item_id = d.order_item_id
            AND lower(trim(r.return_status)) = 'approved') AS received
  FROM order_details d WHERE customer_unique_id IS NOT NULL AND order_date IS NOT NULL),
active AS (
  SELECT customer_unique_id, month, count(*) AS items, sum(is_returned) AS returns,
         sum(refund_amount) AS refund
  FROM items GROUP BY ALL),
history AS (
  SELECT a.customer_unique_id, a.month, count(*) AS earlier,
         count(*) FILTER (e.received::TIMESTAMP < a.month) AS came_back
  FROM active a JOIN items e ON e.customer_unique_id = a.customer_unique_id AND e.order_date < a.month
  GROUP BY ALL)
SELECT strftime(month, '%Y-%m') AS order_month,
       CASE WHEN earlier IS NULL THEN 'New' WHEN 10 * came_back >= 7 * earlier THEN 'High Risk'
            WHEN 10 * came_back >= 4 * earlier THEN 'Medium Risk' ELSE 'Low Risk' END AS tier,
       count(*) AS customers, sum(items) AS items, sum(returns) AS returns, sum(refund) AS refund_loss,
       sum(returns) / sum(items) AS return_rate
FROM active LEFT JOIN history USING (customer_unique_id, month) GROUP BY ALL
