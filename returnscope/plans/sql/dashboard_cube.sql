-- Totals for every subset of the four dimensions of the dashboard.
WITH located AS (
  SELECT d.*, coalesce(strftime(order_date, '%Y-%m'), 'Unknown') AS m, product_category AS c,
         coalesce(upper(trim(s.customer_state)), 'UNKNOWN') AS s,
         CASE WHEN price < 50 THEN '1. Under R$50' WHEN price < 100 THEN '2. R$50-100'
              WHEN price < 200 THEN '3. R$100-200' WHEN price < 500 THEN '4. R$200-500'
              ELSE '5. Above R$500' END AS p
  FROM order_details d JOIN purchases USING (order_id) LEFT JOIN shoppers s USING (customer_id))
SELECT concat_ws(',', CASE WHEN grouping(m) = 0 THEN 'order_month' END,
                 CASE WHEN grouping(c) = 0 THEN 'product_category' END,
                 CASE WHEN grouping(s) = 0 THEN 'customer_state' END,
                 CASE WHEN grouping(p) = 0 THEN 'price_range' END) AS dimensions,
       coalesce(m, 'All') AS order_month, coalesce(c, 'All') AS product_category,
       coalesce(s, 'All') AS customer_state, coalesce(p, 'All') AS price_range,
       count(*) AS items, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_unique_id) AS customers, sum(is_returned) AS returns,
       sum(total_revenue) AS revenue, sum(refund_amount) AS refund
FROM located GROUP BY CUBE (m, c, s, p)
