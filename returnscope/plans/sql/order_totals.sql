-- Item rows rolled up to orders.
SELECT order_id, count(*) AS items, sum(total_revenue)::DECIMAL(22, 2) AS order_revenue,
       sum(refund_amount)::DECIMAL(22, 2) AS order_refund,
       sum(is_returned)::BIGINT AS returned_items, sum(is_returned) > 0 AS any_returned,
       count(DISTINCT product_category) AS product_categories
FROM order_details GROUP BY 1
