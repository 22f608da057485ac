-- Return reasons in fashion and clothing categories.
SELECT product_category, return_reason,
       count(*) AS total_returns,
       ((2 * (sum(price) * 100)::HUGEINT + count(price)) // (2 * count(price)))::DOUBLE / 100
           AS avg_price,
       ((100 * (sum(rating) * 2)::HUGEINT + count(rating)) // (2 * count(rating)))::DOUBLE
           / 100 AS avg_rating,
       round(sum(refund_amount), 2)::DOUBLE AS total_refund_loss,
       CASE WHEN count(days_to_return) = 0 THEN NULL ELSE
       ((100 * (sum(days_to_return) * 2)::HUGEINT + count(days_to_return))
        // (2 * count(days_to_return)))::DOUBLE / 100 END AS avg_days_to_return
FROM order_details
WHERE is_returned = 1
  AND (lower(product_category) LIKE '%fashion%' OR lower(product_category) LIKE '%cloth%')
GROUP BY 1, 2
