-- People with at least 3 orders returning at least half their items, top 20 by refund.
WITH reason AS (
    SELECT customer_unique_id, return_reason AS top_return_reason
    FROM (SELECT customer_unique_id, return_reason, row_number() OVER (
              PARTITION BY customer_unique_id ORDER BY count(*) DESC, return_reason) AS rn
          FROM order_details GROUP BY 1, 2)
    WHERE rn = 1),
cat AS (
    SELECT customer_unique_id, product_category AS most_ordered_category
    FROM (SELECT customer_unique_id, product_category, row_number() OVER (
              PARTITION BY customer_unique_id ORDER BY count(*) DESC, product_category) AS rn
          FROM order_details GROUP BY 1, 2)
    WHERE rn = 1)
SELECT d.customer_unique_id,
       count(DISTINCT order_id) AS total_orders,
       sum(is_returned)::BIGINT AS total_returns,
       ((20000 * sum(is_returned)::HUGEINT + count(*)) // (2 * count(*)))::DOUBLE / 100
           AS return_rate_pct,
       count(DISTINCT product_category) AS categories_ordered,
       count(DISTINCT CASE WHEN is_returned = 1 THEN product_category END)
           AS categories_returned,
       round(sum(refund_amount), 2)::DOUBLE AS total_refund_taken,
       ((2 * (sum(price) * 100)::HUGEINT + count(price)) // (2 * count(price)))::DOUBLE / 100
           AS avg_order_value,
       ((100 * (sum(rating) * 2)::HUGEINT + count(rating)) // (2 * count(rating)))::DOUBLE
           / 100 AS avg_rating,
       any_value(r.top_return_reason) AS top_return_reason,
       any_value(c.most_ordered_category) AS most_ordered_category
FROM order_details d
JOIN reason r ON r.customer_unique_id IS NOT DISTINCT FROM d.customer_unique_id
JOIN cat c ON c.customer_unique_id IS NOT DISTINCT FROM d.customer_unique_id
GROUP BY d.customer_unique_id
HAVING count(DISTINCT order_id) >= 3 AND sum(is_returned) * 2 >= count(*)
ORDER BY total_refund_taken DESC, d.customer_unique_id NULLS FIRST
LIMIT 20
