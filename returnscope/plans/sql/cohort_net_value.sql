-- Net value of the people won in each month, by months since their first order.
WITH own AS (
  SELECT *, min(order_date) OVER (PARTITION BY customer_unique_id) AS first_date
  FROM order_details WHERE customer_unique_id IS NOT NULL AND order_date IS NOT NULL),
people AS (
  SELECT customer_unique_id, strftime(first_date, '%Y-%m') AS cohort_month,
         bool_or(order_date = first_date AND is_returned = 1) AS first_order_returned
  FROM own GROUP BY ALL),
sizes AS (SELECT cohort_month, first_order_returned, count(*) AS cohort_customers FROM people GROUP BY ALL),
months AS (
  SELECT cohort_month, first_order_returned,
         datediff('month', first_date, order_date) AS months_later,
         count(DISTINCT customer_unique_id) AS active_customers, count(DISTINCT order_id) AS orders,
         sum(total_revenue) AS revenue, sum(refund_amount) AS refund, sum(net_revenue) AS net
  FROM own JOIN people USING (customer_unique_id) GROUP BY ALL)
SELECT m.cohort_month, m.first_order_returned, m.months_later, s.cohort_customers, m.active_customers,
       m.orders, m.revenue, m.refund,
       (SELECT sum(e.net) FROM months e
        WHERE e.cohort_month = m.cohort_month AND e.first_order_returned = m.first_order_returned
          AND e.months_later <= m.months_later) AS net_so_far
FROM months m JOIN sizes s USING (cohort_month, first_order_returned)
