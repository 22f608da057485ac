-- Quarterly returns, photos and description of each seller's listings beside
-- what is usual in the category.
WITH sold AS (
  SELECT *, year(order_date) || '-Q' || quarter(order_date) AS order_quarter
  FROM order_details WHERE order_date IS NOT NULL),
rates AS (SELECT product_category, order_quarter, avg(is_returned) AS rate FROM sold GROUP BY ALL),
usual AS (
  SELECT c.product_category, median(p.product_photos_qty) AS photos,
         median(p.product_description_length) AS length
  FROM product_catalog p JOIN clean_category_names c USING (product_id) GROUP BY ALL),
reasons AS (
  SELECT seller_id, product_id, order_quarter, return_reason,
         row_number() OVER (PARTITION BY seller_id, product_id, order_quarter
                            ORDER BY count(*) DESC, return_reason) AS place
  FROM sold WHERE is_returned = 1 AND return_reason <> 'Unknown' GROUP BY 1, 2, 3, 4)
SELECT s.seller_id, s.product_id, s.order_quarter, s.product_category, count(*) AS items,
       sum(is_returned) AS returns, sum(refund_amount) AS refund_loss, sum(rate) AS expected_returns,
       any_value(r.return_reason) AS top_return_reason,
       any_value(p.product_photos_qty) AS photos,
       any_value(p.product_description_length) AS description_length,
       any_value(u.photos) AS usual_photos, any_value(u.length) AS usual_description_length
FROM sold s JOIN rates USING (product_category, order_quarter)
LEFT JOIN usual u USING (product_category)
LEFT JOIN product_catalog p ON p.product_id = s.product_id
LEFT JOIN reasons r ON r.seller_id = s.seller_id AND r.product_id = s.product_id
  AND r.order_quarter = s.order_quarter AND r.place = 1
GROUP BY ALL
