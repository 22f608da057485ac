-- The order-item fact: one row per distinct priced line of a known order
-- with a product, with person, rating, payment, category, delay and the
-- return fields of the line's earliest approved request.
SELECT
    l.order_id,
    l.order_item_id,
    s.customer_unique_id,
    l.product_id,
    l.seller_id,
    array_to_string(list_transform(
        string_split(replace(coalesce(c.english, 'Others'), '_', ' '), ' '),
        lambda w: upper(w[1]) || lower(w[2:])), ' ') AS product_category,
    o.order_date,
    o.delivery_date,
    o.order_status,
    l.price,
    l.freight_value,
    l.price + l.freight_value AS total_revenue,
    coalesce(p.payment_type, 'Unknown') AS payment_method,
    coalesce(r.review_rating, (SELECT m FROM median_rating)) AS rating,
    coalesce(floor(date_diff('microsecond', o.estimated_date, o.delivery_date)
                   / 86400000000.0)::BIGINT, 0) AS delivery_delay_days,
    CASE WHEN coalesce(floor(date_diff('microsecond', o.estimated_date, o.delivery_date)
                             / 86400000000.0), 0) > 0 THEN 1 ELSE 0 END AS is_late_delivery,
    CASE WHEN o.order_status IN ('canceled', 'unavailable') OR q.order_id IS NOT NULL
         THEN 1 ELSE 0 END AS is_returned,
    CASE WHEN NOT (o.order_status IN ('canceled', 'unavailable') OR q.order_id IS NOT NULL)
              THEN 'Not Returned'
         WHEN q.order_id IS NOT NULL
              THEN coalesce(upper(left(q.reason, 1)) || lower(substr(q.reason, 2)), 'Unknown')
         ELSE 'Unknown' END AS return_reason,
    CASE WHEN NOT (o.order_status IN ('canceled', 'unavailable') OR q.order_id IS NOT NULL)
              THEN 0.0
         WHEN q.order_id IS NOT NULL THEN abs(q.days_to_return)
         ELSE NULL END AS days_to_return,
    CASE WHEN q.order_id IS NOT NULL THEN coalesce(q.refund_amount, 0)
         ELSE 0 END::DECIMAL(12, 2) AS refund_amount,
    l.price + l.freight_value
        - (CASE WHEN q.order_id IS NOT NULL THEN coalesce(q.refund_amount, 0)
                ELSE 0 END) AS net_revenue
FROM (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, price, freight_value
      FROM purchase_lines) l
JOIN (SELECT order_id, customer_id, lower(trim(order_status)) AS order_status,
             try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS order_date,
             try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') AS delivery_date,
             try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') AS estimated_date
      FROM purchases) o ON o.order_id = l.order_id
LEFT JOIN shoppers s ON s.customer_id = o.customer_id
LEFT JOIN first_review r ON r.order_id = l.order_id
LEFT JOIN (SELECT order_id, payment_type FROM (
               SELECT order_id, payment_type, row_number() OVER (
                   PARTITION BY order_id ORDER BY payment_sequential, payment_type) AS rn
               FROM order_payments) WHERE rn = 1) p ON p.order_id = l.order_id
LEFT JOIN (SELECT cp.product_id, n.product_category_name_english AS english
           FROM product_catalog cp
           LEFT JOIN category_names n
             ON lower(trim(cp.product_category_name)) = lower(trim(n.product_category_name))
          ) c ON c.product_id = l.product_id
LEFT JOIN (SELECT order_id, order_item_id,
                  regexp_replace(trim(return_reason), ' +', ' ', 'g') AS reason,
                  days_to_return, refund_amount
           FROM (SELECT *, row_number() OVER (
                     PARTITION BY order_id, order_item_id ORDER BY requested_at, return_id) AS rn
                 FROM return_requests WHERE lower(trim(return_status)) = 'approved')
           WHERE rn = 1) q ON q.order_id = l.order_id AND q.order_item_id = l.order_item_id
WHERE l.product_id IS NOT NULL AND l.price IS NOT NULL
