-- Share of delivered items that were late and their return rate per month.
SELECT strftime(order_date, '%Y-%m') AS order_month, count(*) AS delivered,
       sum(is_late_delivery)::BIGINT AS late,
       ((20000 * sum(is_late_delivery)::HUGEINT + count(*)) // (2 * count(*)))::DOUBLE / 100
           AS late_pct,
       CASE WHEN sum(is_late_delivery) = 0 THEN NULL ELSE
       ((20000 * count(*) FILTER (WHERE is_late_delivery = 1 AND is_returned = 1)::HUGEINT
         + sum(is_late_delivery)) // (2 * sum(is_late_delivery)::HUGEINT))::DOUBLE / 100
           END AS late_return_rate_pct,
       (sign(sum(delivery_delay_days))
        * ((200 * abs(sum(delivery_delay_days))::HUGEINT + count(*)) // (2 * count(*))))::DOUBLE
           / 100 AS avg_delay_days
FROM order_details
WHERE delivery_date IS NOT NULL AND order_date IS NOT NULL
GROUP BY 1
