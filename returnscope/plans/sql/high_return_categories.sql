-- Categories whose return rate exceeds 22 percent, with three price bands.
SELECT product_category,
       count(*) AS total_orders,
       sum(is_returned)::BIGINT AS total_returns,
       ((20000 * sum(is_returned)::HUGEINT + count(*)) // (2 * count(*)))::DOUBLE / 100
           AS return_rate_pct,
       round(sum(refund_amount), 2)::DOUBLE AS total_refund_loss,
       ((100 * (sum(rating) * 2)::HUGEINT + count(rating)) // (2 * count(rating)))::DOUBLE
           / 100 AS avg_rating,
       count(*) FILTER (WHERE price < 50) AS orders_0_50,
       count(*) FILTER (WHERE price < 50 AND is_returned = 1) AS returns_0_50,
       count(*) FILTER (WHERE price >= 50 AND price < 200) AS orders_50_200,
       count(*) FILTER (WHERE price >= 50 AND price < 200 AND is_returned = 1) AS returns_50_200,
       count(*) FILTER (WHERE price >= 200) AS orders_200_plus,
       count(*) FILTER (WHERE price >= 200 AND is_returned = 1) AS returns_200_plus
FROM order_details
GROUP BY product_category
HAVING sum(is_returned) * 100 > 22 * count(*)
