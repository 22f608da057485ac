-- Every fact row with its person's return rate, risk tier and score.
WITH p AS (
    SELECT customer_unique_id, sum(is_returned) AS r, count(*) AS n
    FROM order_details WHERE customer_unique_id IS NOT NULL GROUP BY 1)
SELECT d.order_id, d.order_item_id, d.customer_unique_id,
       p.r / p.n AS customer_return_rate,
       CASE WHEN p.n IS NULL THEN NULL
            WHEN p.r * 10 >= 7 * p.n THEN 'High Risk'
            WHEN p.r * 10 >= 4 * p.n THEN 'Medium Risk'
            ELSE 'Low Risk' END AS fraud_flag,
       ((20000 * p.r::HUGEINT + p.n) // (2 * p.n::HUGEINT))::DOUBLE / 100 AS risk_score
FROM order_details d
LEFT JOIN p ON p.customer_unique_id = d.customer_unique_id
