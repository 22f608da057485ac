-- The five fact rows with the smallest item key.
SELECT order_id, order_item_id, product_category, price, is_returned, refund_amount
FROM order_details ORDER BY order_id, order_item_id LIMIT 5
