-- Item rows per order status.
SELECT order_status, count(*) AS rows FROM order_details
WHERE order_status IS NOT NULL GROUP BY 1
