-- The earliest created review per order (ties: smallest id, scored first, lowest score).
SELECT order_id, review_id, review_score, review_creation_date
FROM (SELECT *, row_number() OVER (
          PARTITION BY order_id
          ORDER BY review_creation_date, review_id, review_score IS NULL, review_score) AS rn
      FROM order_reviews)
WHERE rn = 1
