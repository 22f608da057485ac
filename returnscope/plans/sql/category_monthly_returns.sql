-- Return rate and refund per category and purchase month.
SELECT product_category, strftime(order_date, '%Y-%m') AS order_month, count(*) AS rows,
       sum(is_returned)::BIGINT AS returns,
       ((20000 * sum(is_returned)::HUGEINT + count(*)) // (2 * count(*)))::DOUBLE / 100
           AS return_rate_pct,
       round(sum(refund_amount), 2)::DOUBLE AS total_refund
FROM order_details WHERE order_date IS NOT NULL GROUP BY 1, 2
