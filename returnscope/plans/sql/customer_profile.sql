-- One profile row per person with spend, refunds, return rate and risk tier.
WITH place AS (
    SELECT customer_unique_id, customer_city, customer_state
    FROM (SELECT d.customer_unique_id, s.customer_city, s.customer_state, row_number() OVER (
              PARTITION BY d.customer_unique_id
              ORDER BY d.order_date IS NULL, d.order_date, d.order_id) AS rn
          FROM order_details d
          JOIN purchases p ON p.order_id = d.order_id
          JOIN shoppers s ON s.customer_id = p.customer_id
          WHERE d.customer_unique_id IS NOT NULL)
    WHERE rn = 1)
SELECT d.customer_unique_id,
       any_value(pl.customer_city) AS customer_city,
       any_value(pl.customer_state) AS customer_state,
       count(*) AS total_orders,
       sum(is_returned)::BIGINT AS total_returns,
       sum(is_returned) / count(*) AS return_rate,
       round(sum(total_revenue), 2)::DOUBLE AS total_spent,
       round(sum(refund_amount), 2)::DOUBLE AS total_refund,
       round(sum(net_revenue), 2)::DOUBLE AS net_value,
       ((100 * (sum(rating) * 2)::HUGEINT + count(rating)) // (2 * count(rating)))::DOUBLE
           / 100 AS avg_rating,
       CASE WHEN sum(is_returned) * 10 >= 7 * count(*) THEN 'High Risk'
            WHEN sum(is_returned) * 10 >= 4 * count(*) THEN 'Medium Risk'
            ELSE 'Low Risk' END AS fraud_flag,
       ((20000 * sum(is_returned)::HUGEINT + count(*)) // (2 * count(*)))::DOUBLE / 100
           AS risk_score,
       ((20000 * sum(is_returned)::HUGEINT + count(*)) // (2 * count(*)))::DOUBLE / 100
           AS return_rate_pct
FROM order_details d
JOIN place pl ON pl.customer_unique_id = d.customer_unique_id
WHERE d.customer_unique_id IS NOT NULL
GROUP BY d.customer_unique_id
