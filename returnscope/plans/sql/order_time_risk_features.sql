-- What was known of a buyer when each order was placed: each order looks back
-- at the buyer's earlier orders one by one.
WITH placed AS (
  SELECT p.order_id, s.customer_unique_id,
         try_strptime(p.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS order_date
  FROM purchases p LEFT JOIN (SELECT DISTINCT ON (customer_id) * FROM shoppers) s USING (customer_id)
  WHERE regexp_full_match(p.order_purchase_timestamp, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
    AND try_strptime(p.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
items AS (SELECT DISTINCT order_id, order_item_id FROM purchase_lines),
approved AS (SELECT DISTINCT * FROM return_requests WHERE lower(trim(return_status)) = 'approved'),
earlier AS (
  SELECT o.order_id, count(*) AS orders, max(e.order_date) AS last_date,
         sum((SELECT count(*) FROM items i WHERE i.order_id = e.order_id)) AS items
  FROM placed o JOIN placed e
    ON e.customer_unique_id = o.customer_unique_id AND e.order_date < o.order_date
  GROUP BY o.order_id),
returned AS (
  SELECT o.order_id, count(DISTINCT (i.order_id, i.order_item_id)) AS items,
         sum(coalesce(r.refund_amount, 0)) AS refund
  FROM placed o JOIN placed e
    ON e.customer_unique_id = o.customer_unique_id AND e.order_date < o.order_date
  JOIN items i ON i.order_id = e.order_id
  JOIN approved r ON r.order_id = i.order_id AND r.order_item_id = i.order_item_id
    AND r.ingested_at < o.order_date
  GROUP BY o.order_id)
SELECT o.order_id, o.customer_unique_id, o.order_date,
       CASE WHEN o.customer_unique_id IS NOT NULL THEN coalesce(e.orders, 0) END AS prior_orders,
       CASE WHEN o.customer_unique_id IS NOT NULL THEN coalesce(e.items, 0) END AS prior_items,
       CASE WHEN o.customer_unique_id IS NOT NULL THEN coalesce(r.items, 0) END AS prior_returned_items,
       CASE WHEN o.customer_unique_id IS NOT NULL THEN coalesce(r.refund, 0) END AS prior_refund,
       floor((epoch_us(o.order_date) - epoch_us(e.last_date)) / 86400000000) AS days_since_last_order
FROM placed o LEFT JOIN earlier e USING (order_id) LEFT JOIN returned r USING (order_id)
