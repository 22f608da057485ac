-- Average rating of kept and returned rows per category and the gap between
-- the two rounded averages.
WITH a AS (
    SELECT product_category,
           count(*) FILTER (WHERE is_returned = 0) AS kept_rows,
           count(*) FILTER (WHERE is_returned = 1) AS returned_rows,
           count(rating) FILTER (WHERE is_returned = 0) AS kept_n,
           count(rating) FILTER (WHERE is_returned = 1) AS returned_n,
           sum(rating) FILTER (WHERE is_returned = 0) AS kept_sum,
           sum(rating) FILTER (WHERE is_returned = 1) AS returned_sum
    FROM order_details GROUP BY 1),
r AS (
    SELECT product_category, kept_rows, returned_rows,
           CASE WHEN kept_n > 0 THEN
               ((100 * (kept_sum * 2)::HUGEINT + kept_n) // (2 * kept_n))::DOUBLE / 100
           END AS kept_avg_rating,
           CASE WHEN returned_n > 0 THEN
               ((100 * (returned_sum * 2)::HUGEINT + returned_n) // (2 * returned_n))::DOUBLE
               / 100
           END AS returned_avg_rating
    FROM a)
SELECT *, (kept_avg_rating::DECIMAL(5,2) - returned_avg_rating::DECIMAL(5,2))::DOUBLE AS rating_gap
FROM r
