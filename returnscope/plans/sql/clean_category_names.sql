-- Readable English category per product, 'Others' when unknown.
SELECT c.product_id,
       array_to_string(list_transform(
           string_split(replace(coalesce(n.product_category_name_english, 'Others'), '_', ' '), ' '),
           lambda w: upper(w[1]) || lower(w[2:])), ' ') AS product_category
FROM product_catalog c
LEFT JOIN category_names n
  ON lower(trim(c.product_category_name)) = lower(trim(n.product_category_name))
