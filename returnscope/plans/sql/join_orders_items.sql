-- Every order with each stored line; item-less orders once with empty line columns.
SELECT o.order_id, o.customer_id, o.order_status, l.order_item_id, l.product_id, l.seller_id,
       l.price, l.freight_value
FROM purchases o
LEFT JOIN purchase_lines l ON l.order_id = o.order_id
