-- Row and column counts of every raw feed and of the fact table.
SELECT 'purchases' AS table_name, count(*) AS rows, 8 AS columns,
       ['order_id', 'customer_id', 'order_status', 'order_purchase_timestamp', 'order_approved_at', 'order_delivered_carrier_date', 'order_delivered_customer_date', 'order_estimated_delivery_date'] AS column_names FROM purchases
UNION ALL
SELECT 'purchase_lines' AS table_name, count(*) AS rows, 7 AS columns,
       ['order_id', 'order_item_id', 'product_id', 'seller_id', 'shipping_limit_date', 'price', 'freight_value'] AS column_names FROM purchase_lines
UNION ALL
SELECT 'shoppers' AS table_name, count(*) AS rows, 5 AS columns,
       ['customer_id', 'customer_unique_id', 'customer_zip_code_prefix', 'customer_city', 'customer_state'] AS column_names FROM shoppers
UNION ALL
SELECT 'order_reviews' AS table_name, count(*) AS rows, 7 AS columns,
       ['review_id', 'order_id', 'review_score', 'review_comment_title', 'review_comment_message', 'review_creation_date', 'review_answer_timestamp'] AS column_names FROM order_reviews
UNION ALL
SELECT 'order_payments' AS table_name, count(*) AS rows, 5 AS columns,
       ['order_id', 'payment_sequential', 'payment_type', 'payment_installments', 'payment_value'] AS column_names FROM order_payments
UNION ALL
SELECT 'product_catalog' AS table_name, count(*) AS rows, 6 AS columns,
       ['product_id', 'product_category_name', 'product_name_length', 'product_description_length', 'product_photos_qty', 'product_weight_g'] AS column_names FROM product_catalog
UNION ALL
SELECT 'category_names' AS table_name, count(*) AS rows, 2 AS columns,
       ['product_category_name', 'product_category_name_english'] AS column_names FROM category_names
UNION ALL
SELECT 'merchants' AS table_name, count(*) AS rows, 4 AS columns,
       ['seller_id', 'seller_zip_code_prefix', 'seller_city', 'seller_state'] AS column_names FROM merchants
UNION ALL
SELECT 'return_requests' AS table_name, count(*) AS rows, 9 AS columns,
       ['return_id', 'order_id', 'order_item_id', 'requested_at', 'return_reason', 'return_status', 'days_to_return', 'refund_amount', 'ingested_at'] AS column_names FROM return_requests
UNION ALL
SELECT 'return_survey' AS table_name, count(*) AS rows, 7 AS columns,
       ['response_id', 'Return_Reason', 'Return_Status', 'User_Age', 'User_Gender', 'Discount_Applied', 'Days_to_Return'] AS column_names FROM return_survey
UNION ALL
SELECT 'refund_ledger' AS table_name, count(*) AS rows, 3 AS columns,
       ['txn_id', 'txn_ts', 'Refunds'] AS column_names FROM refund_ledger
UNION ALL
SELECT 'shopper_activity' AS table_name, count(*) AS rows, 4 AS columns,
       ['activity_id', 'session_count', 'avg_session_minutes', 'Churn'] AS column_names FROM shopper_activity
UNION ALL
SELECT 'order_details', count(*), 21, ['order_id', 'order_item_id', 'customer_unique_id', 'product_id', 'seller_id', 'product_category', 'order_date', 'delivery_date', 'order_status', 'price', 'freight_value', 'total_revenue', 'payment_method', 'rating', 'delivery_delay_days', 'is_late_delivery', 'is_returned', 'return_reason', 'days_to_return', 'refund_amount', 'net_revenue'] FROM order_details
