-- Top 15 sellers with more than 50 rows by return rate.
WITH reason AS (
    SELECT seller_id, return_reason AS top_return_reason
    FROM (SELECT seller_id, return_reason, row_number() OVER (
              PARTITION BY seller_id ORDER BY count(*) DESC, return_reason) AS rn
          FROM order_details GROUP BY 1, 2)
    WHERE rn = 1),
cat AS (
    SELECT seller_id, product_category AS top_category
    FROM (SELECT seller_id, product_category, row_number() OVER (
              PARTITION BY seller_id ORDER BY count(*) DESC, product_category) AS rn
          FROM order_details GROUP BY 1, 2)
    WHERE rn = 1)
SELECT d.seller_id,
       count(*) AS total_orders,
       sum(is_returned)::BIGINT AS total_returns,
       ((20000 * sum(is_returned)::HUGEINT + count(*)) // (2 * count(*)))::DOUBLE / 100
           AS return_rate_pct,
       round(sum(refund_amount), 2)::DOUBLE AS total_refund_loss,
       ((100 * (sum(rating) * 2)::HUGEINT + count(rating)) // (2 * count(rating)))::DOUBLE
           / 100 AS avg_rating,
       any_value(r.top_return_reason) AS top_return_reason,
       any_value(c.top_category) AS top_category
FROM order_details d
JOIN reason r ON r.seller_id = d.seller_id
JOIN cat c ON c.seller_id = d.seller_id
GROUP BY d.seller_id
HAVING count(*) > 50
ORDER BY return_rate_pct DESC, d.seller_id
LIMIT 15
