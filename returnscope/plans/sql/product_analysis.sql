-- One row per category with returns, revenue, refund, averages and top reason.
WITH reason_counts AS (
    SELECT product_category, return_reason, count(*) AS n
    FROM order_details
    WHERE is_returned = 1 AND return_reason <> 'Unknown'
    GROUP BY 1, 2),
top_reason AS (
    SELECT product_category, return_reason AS top_return_reason
    FROM (SELECT *, row_number() OVER (PARTITION BY product_category
                                       ORDER BY n DESC, return_reason) AS rn
          FROM reason_counts)
    WHERE rn = 1)
SELECT d.product_category,
       count(*) AS total_orders,
       sum(is_returned)::BIGINT AS total_returns,
       ((20000 * sum(is_returned)::HUGEINT + count(*)) // (2 * count(*)))::DOUBLE / 100
           AS return_rate_pct,
       round(sum(total_revenue), 2)::DOUBLE AS total_revenue,
       round(sum(refund_amount), 2)::DOUBLE AS total_refund,
       ((2 * (sum(price) * 100)::HUGEINT + count(price)) // (2 * count(price)))::DOUBLE / 100
           AS avg_price,
       ((100 * (sum(rating) * 2)::HUGEINT + count(rating)) // (2 * count(rating)))::DOUBLE
           / 100 AS avg_rating,
       ((100 * (sum(days_to_return) * 2)::HUGEINT + count(days_to_return))
        // (2 * count(days_to_return)))::DOUBLE / 100 AS avg_days_to_return,
       (round(sum(total_revenue), 2) - round(sum(refund_amount), 2))::DOUBLE AS net_revenue,
       any_value(t.top_return_reason) AS top_return_reason
FROM order_details d
LEFT JOIN top_reason t ON t.product_category = d.product_category
GROUP BY d.product_category
