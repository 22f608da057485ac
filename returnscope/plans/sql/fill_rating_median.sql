-- Each distinct line of a known order with its first scored review rating or the median.
SELECT l.order_id, l.order_item_id, coalesce(r.review_rating, (SELECT m FROM median_rating))
           AS rating
FROM (SELECT DISTINCT order_id, order_item_id FROM purchase_lines) l
JOIN purchases o ON o.order_id = l.order_id
LEFT JOIN first_review r ON r.order_id = l.order_id
