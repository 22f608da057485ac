-- One row per item line with how many copies of it arrived.
SELECT order_id, order_item_id, any_value(product_id) AS product_id,
       any_value(seller_id) AS seller_id, any_value(price) AS price,
       any_value(freight_value) AS freight_value, count(*) AS copies_seen
FROM purchase_lines
GROUP BY 1, 2
