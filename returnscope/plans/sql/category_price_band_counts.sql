-- Category x five price bands of rows and returns, top 20 by returns.
SELECT product_category,
       count(*) AS total_orders,
       count(*) FILTER (WHERE price < 50) AS orders_0_50,
       count(*) FILTER (WHERE price < 50 AND is_returned = 1) AS returns_0_50,
       count(*) FILTER (WHERE price >= 50 AND price < 100) AS orders_50_100,
       count(*) FILTER (WHERE price >= 50 AND price < 100 AND is_returned = 1) AS returns_50_100,
       count(*) FILTER (WHERE price >= 100 AND price < 200) AS orders_100_200,
       count(*) FILTER (WHERE price >= 100 AND price < 200 AND is_returned = 1) AS returns_100_200,
       count(*) FILTER (WHERE price >= 200 AND price < 500) AS orders_200_500,
       count(*) FILTER (WHERE price >= 200 AND price < 500 AND is_returned = 1) AS returns_200_500,
       count(*) FILTER (WHERE price >= 500) AS orders_500_plus,
       count(*) FILTER (WHERE price >= 500 AND is_returned = 1) AS returns_500_plus,
       sum(is_returned)::BIGINT AS total_returns,
       ((20000 * sum(is_returned)::HUGEINT + count(*)) // (2 * count(*)))::DOUBLE / 100
           AS overall_return_rate_pct
FROM order_details
GROUP BY product_category
ORDER BY total_returns DESC, product_category
LIMIT 20
