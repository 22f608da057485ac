-- Monthly returns of each seller beside those that the goods sold lead to expect.
WITH dated AS (
  SELECT *, strftime(order_date, '%Y-%m') AS order_month
  FROM order_details WHERE order_date IS NOT NULL),
usual AS (SELECT order_month, product_category, avg(is_returned) AS rate FROM dated GROUP BY ALL)
SELECT seller_id, order_month, count(*) AS items, sum(is_returned) AS returns,
       sum(refund_amount) AS refund_loss,
       round(100.0 * sum(is_returned) / count(*), 2)::DOUBLE AS return_rate_pct,
       sum(rate) AS expected_returns, sum(is_returned) / nullif(sum(rate), 0) AS return_index
FROM dated JOIN usual USING (order_month, product_category)
GROUP BY seller_id, order_month
