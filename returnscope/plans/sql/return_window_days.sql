-- Median and 90th percentile of days to return, purchase-to-delivery days
-- and their sum per category, over returned rows with known days to return.
WITH r AS (
    SELECT product_category, days_to_return,
           date_diff('day', order_date::DATE, delivery_date::DATE)::DOUBLE AS delivery
    FROM order_details
    WHERE is_returned = 1 AND days_to_return IS NOT NULL)
SELECT product_category, count(*) AS returns,
       quantile_cont(days_to_return, 0.5) AS p50_days_to_return,
       quantile_cont(days_to_return, 0.9) AS p90_days_to_return,
       quantile_cont(delivery, 0.5) AS p50_delivery_days,
       quantile_cont(delivery, 0.9) AS p90_delivery_days,
       quantile_cont(delivery + days_to_return, 0.5) AS p50_purchase_to_return_days,
       quantile_cont(delivery + days_to_return, 0.9) AS p90_purchase_to_return_days
FROM r GROUP BY 1 ORDER BY 1
