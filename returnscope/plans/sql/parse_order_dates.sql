-- Order text times parsed strictly; bad_dates counts non-null texts that failed.
SELECT order_id,
       try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS order_purchase_timestamp,
       try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') AS order_approved_at,
       try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S')
           AS order_delivered_carrier_date,
       try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S')
           AS order_delivered_customer_date,
       try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S')
           AS order_estimated_delivery_date,
       ((order_purchase_timestamp IS NOT NULL
         AND try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') IS NULL)::INTEGER
        + (order_approved_at IS NOT NULL
           AND try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') IS NULL)::INTEGER
        + (order_delivered_carrier_date IS NOT NULL
           AND try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') IS NULL)::INTEGER
        + (order_delivered_customer_date IS NOT NULL
           AND try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') IS NULL)::INTEGER
        + (order_estimated_delivery_date IS NOT NULL
           AND try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') IS NULL)::INTEGER
       )::INTEGER AS bad_dates
FROM purchases
