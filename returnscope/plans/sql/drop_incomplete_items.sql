-- Rows of the orders-to-lines join lacking a product or a price.
SELECT count(*) AS rows_in,
       count(*) FILTER (WHERE l.product_id IS NULL OR l.price IS NULL) AS rows_dropped,
       count(*) - count(*) FILTER (WHERE l.product_id IS NULL OR l.price IS NULL) AS rows_kept,
       count(*) FILTER (WHERE l.order_id IS NULL) AS orders_without_lines
FROM purchases o
LEFT JOIN purchase_lines l ON l.order_id = o.order_id
