-- Return rate per price band inside each category, top 20 by the rate under 50.
SELECT * FROM (
SELECT product_category,
       count(*) AS total_orders,
       CASE WHEN count(*) FILTER (WHERE price < 50) = 0 THEN NULL ELSE
       ((20000 * count(*) FILTER (WHERE price < 50 AND is_returned = 1)::HUGEINT
         + count(*) FILTER (WHERE price < 50))
        // (2 * count(*) FILTER (WHERE price < 50)))::DOUBLE / 100 END AS fraud_rate_0_50,
       CASE WHEN count(*) FILTER (WHERE price >= 50 AND price < 100) = 0 THEN NULL ELSE
       ((20000 * count(*) FILTER (WHERE price >= 50 AND price < 100 AND is_returned = 1)::HUGEINT
         + count(*) FILTER (WHERE price >= 50 AND price < 100))
        // (2 * count(*) FILTER (WHERE price >= 50 AND price < 100)))::DOUBLE / 100 END AS fraud_rate_50_100,
       CASE WHEN count(*) FILTER (WHERE price >= 100 AND price < 200) = 0 THEN NULL ELSE
       ((20000 * count(*) FILTER (WHERE price >= 100 AND price < 200 AND is_returned = 1)::HUGEINT
         + count(*) FILTER (WHERE price >= 100 AND price < 200))
        // (2 * count(*) FILTER (WHERE price >= 100 AND price < 200)))::DOUBLE / 100 END AS fraud_rate_100_200,
       CASE WHEN count(*) FILTER (WHERE price >= 200 AND price < 500) = 0 THEN NULL ELSE
       ((20000 * count(*) FILTER (WHERE price >= 200 AND price < 500 AND is_returned = 1)::HUGEINT
         + count(*) FILTER (WHERE price >= 200 AND price < 500))
        // (2 * count(*) FILTER (WHERE price >= 200 AND price < 500)))::DOUBLE / 100 END AS fraud_rate_200_500,
       CASE WHEN count(*) FILTER (WHERE price >= 500) = 0 THEN NULL ELSE
       ((20000 * count(*) FILTER (WHERE price >= 500 AND is_returned = 1)::HUGEINT
         + count(*) FILTER (WHERE price >= 500))
        // (2 * count(*) FILTER (WHERE price >= 500)))::DOUBLE / 100 END AS fraud_rate_500_plus,
       ((20000 * sum(is_returned)::HUGEINT + count(*)) // (2 * count(*)))::DOUBLE / 100
           AS overall_return_rate_pct
FROM order_details
GROUP BY product_category)
ORDER BY fraud_rate_0_50 DESC NULLS FIRST, product_category
LIMIT 20
