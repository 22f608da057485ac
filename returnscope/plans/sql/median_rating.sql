-- Median first-review rating over all order-item rows (item-less orders once,
-- repeated lines as often as stored), before incomplete rows are dropped.
SELECT median(r.review_rating) AS m
FROM purchases o
LEFT JOIN purchase_lines l ON l.order_id = o.order_id
JOIN first_review r ON r.order_id = o.order_id
