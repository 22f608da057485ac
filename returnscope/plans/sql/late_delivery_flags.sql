-- Delivery delay in floored days, late flag and delivery label per order.
SELECT order_id,
       coalesce(floor(date_diff('microsecond', est, delivered) / 86400000000.0)::BIGINT, 0)
           AS delivery_delay_days,
       CASE WHEN coalesce(floor(date_diff('microsecond', est, delivered) / 86400000000.0), 0) > 0
            THEN 1 ELSE 0 END AS is_late_delivery,
       coalesce(strftime(delivered, '%Y-%m-%d %H:%M:%S'), 'Not Delivered') AS delivery_date_label
FROM (SELECT order_id,
             try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') AS delivered,
             try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') AS est
      FROM purchases)
