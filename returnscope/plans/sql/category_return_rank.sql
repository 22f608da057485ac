-- Top 15 categories by return rate with their rank among all categories.
SELECT product_category, total_orders, total_returns, return_rate_pct, total_refund_loss,
       avg_rating, avg_loss_per_order, fraud_rank
FROM (
    SELECT product_category,
           count(*) AS total_orders,
           sum(is_returned)::BIGINT AS total_returns,
           ((20000 * sum(is_returned)::HUGEINT + count(*)) // (2 * count(*)))::DOUBLE / 100
               AS return_rate_pct,
           round(sum(refund_amount), 2)::DOUBLE AS total_refund_loss,
           ((100 * (sum(rating) * 2)::HUGEINT + count(rating)) // (2 * count(rating)))::DOUBLE
               / 100 AS avg_rating,
           ((2 * (sum(refund_amount) * 100)::HUGEINT + count(*)) // (2 * count(*)))::DOUBLE
               / 100 AS avg_loss_per_order,
           rank() OVER (ORDER BY sum(is_returned) / count(*) DESC)::BIGINT AS fraud_rank
    FROM order_details
    GROUP BY product_category)
ORDER BY return_rate_pct DESC, product_category
LIMIT 15
