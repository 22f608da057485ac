-- Categories with more than 100 rows with return rates in three price bands.
SELECT product_category,
       count(*) AS total_orders,
       sum(is_returned)::BIGINT AS total_returns,
       ((20000 * sum(is_returned)::HUGEINT + count(*)) // (2 * count(*)))::DOUBLE / 100
           AS return_rate_pct,
       round(sum(refund_amount), 2)::DOUBLE AS total_refund_loss,
       ((100 * (sum(rating) * 2)::HUGEINT + count(rating)) // (2 * count(rating)))::DOUBLE
           / 100 AS avg_rating,
       CASE WHEN count(*) FILTER (WHERE price < 50) = 0 THEN NULL ELSE
       ((20000 * count(*) FILTER (WHERE price < 50 AND is_returned = 1)::HUGEINT
         + count(*) FILTER (WHERE price < 50))
        // (2 * count(*) FILTER (WHERE price < 50)))::DOUBLE / 100 END AS return_pct_0_50,
       CASE WHEN count(*) FILTER (WHERE price >= 50 AND price < 200) = 0 THEN NULL ELSE
       ((20000 * count(*) FILTER (WHERE price >= 50 AND price < 200 AND is_returned = 1)::HUGEINT
         + count(*) FILTER (WHERE price >= 50 AND price < 200))
        // (2 * count(*) FILTER (WHERE price >= 50 AND price < 200)))::DOUBLE / 100
           END AS return_pct_50_200,
       CASE WHEN count(*) FILTER (WHERE price >= 200) = 0 THEN NULL ELSE
       ((20000 * count(*) FILTER (WHERE price >= 200 AND is_returned = 1)::HUGEINT
         + count(*) FILTER (WHERE price >= 200))
        // (2 * count(*) FILTER (WHERE price >= 200)))::DOUBLE / 100 END AS return_pct_200_plus
FROM order_details
GROUP BY product_category
HAVING count(*) > 100
