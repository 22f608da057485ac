-- Categories with more than 200 rows by share of returns within two days.
SELECT * FROM (
SELECT product_category,
       count(*) AS total_orders,
       sum(is_returned)::BIGINT AS total_returns,
       count(*) FILTER (WHERE is_returned = 1 AND days_to_return >= 0 AND days_to_return <= 1)
           AS same_day_returns,
       count(*) FILTER (WHERE is_returned = 1 AND days_to_return > 1 AND days_to_return <= 2)
           AS two_day_returns,
       ((100 * (sum(rating) * 2)::HUGEINT + count(rating)) // (2 * count(rating)))::DOUBLE
           / 100 AS avg_rating,
       round(sum(refund_amount), 2)::DOUBLE AS total_refund_loss,
       CASE WHEN sum(is_returned) = 0 THEN NULL ELSE
       ((20000 * count(*) FILTER (WHERE is_returned = 1 AND days_to_return <= 2)::HUGEINT
         + sum(is_returned)) // (2 * sum(is_returned)::HUGEINT))::DOUBLE / 100
           END AS quick_return_fraud_pct
FROM order_details
GROUP BY product_category
HAVING count(*) > 200)
ORDER BY quick_return_fraud_pct DESC NULLS FIRST, product_category
LIMIT 15
