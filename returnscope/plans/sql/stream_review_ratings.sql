-- Scored lines and average first-review score per category.
WITH pick AS (
    SELECT order_id, review_score
    FROM (SELECT *, row_number() OVER (
              PARTITION BY order_id
              ORDER BY review_creation_date, review_id, review_score IS NULL, review_score) AS rn
          FROM order_reviews)
    WHERE rn = 1 AND review_score IS NOT NULL),
cat AS (
    SELECT c.product_id,
           array_to_string(list_transform(
               string_split(replace(coalesce(n.product_category_name_english, 'Others'), '_', ' '),
                            ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS product_category
    FROM product_catalog c
    LEFT JOIN category_names n
      ON lower(trim(c.product_category_name)) = lower(trim(n.product_category_name)))
SELECT coalesce(c.product_category, 'Others') AS product_category, count(*) AS scored_lines,
       ((200 * sum(p.review_score)::HUGEINT + count(*)) // (2 * count(*)))::DOUBLE / 100
           AS avg_rating
FROM (SELECT DISTINCT order_id, order_item_id, product_id FROM purchase_lines) l
JOIN pick p ON p.order_id = l.order_id
LEFT JOIN cat c ON c.product_id = l.product_id
GROUP BY 1
