-- The ten categories with the most item rows.
SELECT product_category, count(*) AS rows FROM order_details
GROUP BY 1 ORDER BY rows DESC, product_category LIMIT 10
