-- One row per person with return rate, refunds, habits and risk tier.
WITH pay AS (
    SELECT customer_unique_id, payment_method AS most_used_payment
    FROM (SELECT customer_unique_id, payment_method, row_number() OVER (
              PARTITION BY customer_unique_id ORDER BY count(*) DESC, payment_method) AS rn
          FROM order_details WHERE customer_unique_id IS NOT NULL
          GROUP BY 1, 2)
    WHERE rn = 1),
cat AS (
    SELECT customer_unique_id, product_category AS most_returned_category
    FROM (SELECT customer_unique_id, product_category, row_number() OVER (
              PARTITION BY customer_unique_id ORDER BY count(*) DESC, product_category) AS rn
          FROM order_details WHERE customer_unique_id IS NOT NULL
          GROUP BY 1, 2)
    WHERE rn = 1)
SELECT d.customer_unique_id,
       count(*) AS total_orders,
       sum(is_returned)::BIGINT AS total_returns,
       ((20000 * sum(is_returned)::HUGEINT + count(*)) // (2 * count(*)))::DOUBLE / 100
           AS return_rate_pct,
       round(sum(refund_amount), 2)::DOUBLE AS total_refund_taken,
       ((2 * (sum(total_revenue) * 100)::HUGEINT + count(total_revenue))
        // (2 * count(total_revenue)))::DOUBLE / 100 AS avg_order_value,
       any_value(p.most_used_payment) AS most_used_payment,
       any_value(c.most_returned_category) AS most_returned_category,
       CASE WHEN sum(is_returned) * 10 >= 7 * count(*) THEN 'High Risk'
            WHEN sum(is_returned) * 10 >= 4 * count(*) THEN 'Medium Risk'
            ELSE 'Low Risk' END AS fraud_flag,
       ((20000 * sum(is_returned)::HUGEINT + count(*)) // (2 * count(*)))::DOUBLE / 100
           AS risk_score
FROM order_details d
JOIN pay p ON p.customer_unique_id = d.customer_unique_id
JOIN cat c ON c.customer_unique_id = d.customer_unique_id
WHERE d.customer_unique_id IS NOT NULL
GROUP BY d.customer_unique_id
