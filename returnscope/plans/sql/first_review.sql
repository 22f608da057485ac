-- Score of each order's earliest created scored review (ties: smallest
-- review_id, lowest score).
SELECT order_id, review_score::DOUBLE AS review_rating
FROM (SELECT order_id, review_score, row_number() OVER (
          PARTITION BY order_id ORDER BY review_creation_date, review_id, review_score) AS rn
      FROM order_reviews WHERE review_score IS NOT NULL)
WHERE rn = 1
