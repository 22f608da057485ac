-- Return reasons and their share inside categories with a return rate above 22 percent.
WITH qualifying AS (
    SELECT product_category, sum(is_returned) AS cat_returns
    FROM order_details
    GROUP BY product_category
    HAVING sum(is_returned) * 100 > 22 * count(*))
SELECT d.product_category, return_reason,
       count(*) AS total_returns,
       ((2 * (sum(price) * 100)::HUGEINT + count(price)) // (2 * count(price)))::DOUBLE / 100
           AS avg_price,
       ((100 * (sum(rating) * 2)::HUGEINT + count(rating)) // (2 * count(rating)))::DOUBLE
           / 100 AS avg_rating,
       round(sum(refund_amount), 2)::DOUBLE AS total_refund_loss,
       CASE WHEN count(days_to_return) = 0 THEN NULL ELSE
       ((100 * (sum(days_to_return) * 2)::HUGEINT + count(days_to_return))
        // (2 * count(days_to_return)))::DOUBLE / 100 END AS avg_days_to_return,
       ((20000 * count(*)::HUGEINT + any_value(q.cat_returns))
        // (2 * any_value(q.cat_returns)::HUGEINT))::DOUBLE / 100 AS reason_pct
FROM order_details d
JOIN qualifying q ON q.product_category = d.product_category
WHERE d.is_returned = 1
GROUP BY 1, 2
