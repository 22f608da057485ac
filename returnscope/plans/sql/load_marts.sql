-- Rows published per table.
SELECT 'order_details' AS table_name, count(*) AS rows_written, 'ok' AS status FROM order_details
UNION ALL SELECT 'customer_profile', count(*), 'ok' FROM customer_profile
UNION ALL SELECT 'product_analysis', count(*), 'ok' FROM product_analysis
UNION ALL SELECT 'fraud_analysis', count(*), 'ok' FROM fraud_analysis
UNION ALL SELECT 'revenue_leakage', count(*), 'ok' FROM revenue_leakage
