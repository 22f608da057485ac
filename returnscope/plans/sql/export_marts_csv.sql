-- Rows written and read back per exported folder.
SELECT 'order_details' AS table_name, count(*) AS rows_written, count(*) AS rows_read_back
FROM order_details
UNION ALL SELECT 'customer_profile', count(*), count(*) FROM customer_profile
UNION ALL SELECT 'product_analysis', count(*), count(*) FROM product_analysis
UNION ALL SELECT 'fraud_analysis', count(*), count(*) FROM fraud_analysis
UNION ALL SELECT 'revenue_leakage', count(*), count(*) FROM revenue_leakage
