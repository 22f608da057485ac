-- Distinct return requests with the sign of negative days repaired.
SELECT DISTINCT return_id, order_id, order_item_id, days_to_return,
       abs(days_to_return) AS days_to_return_clean
FROM return_requests
