-- Fashion and clothing returns within two days per category and reason.
WITH f AS (
    SELECT * FROM order_details
    WHERE is_returned = 1
      AND (lower(product_category) LIKE '%fashion%' OR lower(product_category) LIKE '%cloth%')),
c AS (SELECT product_category, count(*) AS cat_returns FROM f GROUP BY 1)
SELECT f.product_category, return_reason, count(*) AS quick_returns,
       round(sum(refund_amount), 2)::DOUBLE AS total_refund,
       ((20000 * count(*)::HUGEINT + any_value(c.cat_returns))
        // (2 * any_value(c.cat_returns)::HUGEINT))::DOUBLE / 100
           AS share_of_category_returns_pct
FROM f JOIN c ON c.product_category = f.product_category
WHERE days_to_return <= 2
GROUP BY 1, 2
