-- Orders per normalised status and the raw spellings behind it.
SELECT lower(trim(order_status)) AS order_status, count(*) AS orders,
       count(DISTINCT order_status) AS raw_variants
FROM purchases
GROUP BY 1
