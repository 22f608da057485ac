-- Return rate by how many orders a person has placed.
WITH p AS (
    SELECT customer_unique_id, count(DISTINCT order_id) AS orders, count(*) AS n,
           sum(is_returned) AS r
    FROM order_details WHERE customer_unique_id IS NOT NULL GROUP BY 1)
SELECT CASE WHEN orders = 1 THEN '1' WHEN orders = 2 THEN '2' WHEN orders <= 4 THEN '3-4'
            WHEN orders <= 9 THEN '5-9' ELSE '10+' END AS bucket,
       count(*) AS customers, sum(n)::BIGINT AS rows, sum(r)::BIGINT AS returns,
       ((20000 * sum(r)::HUGEINT + sum(n)) // (2 * sum(n)::HUGEINT))::DOUBLE / 100
           AS return_rate_pct
FROM p GROUP BY 1
