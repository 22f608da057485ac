-- Rows read, valid and rejected per raw feed.
SELECT 'purchases' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE "order_id" IS NOT NULL AND "customer_id" IS NOT NULL AND "order_status" IS NOT NULL AND "order_purchase_timestamp" IS NOT NULL AND "order_estimated_delivery_date" IS NOT NULL AND try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL) AS rows_valid,
       count(*) - count(*) FILTER (WHERE "order_id" IS NOT NULL AND "customer_id" IS NOT NULL AND "order_status" IS NOT NULL AND "order_purchase_timestamp" IS NOT NULL AND "order_estimated_delivery_date" IS NOT NULL AND try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL) AS rows_rejected
FROM purchases
UNION ALL
SELECT 'purchase_lines' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE "order_id" IS NOT NULL AND "order_item_id" IS NOT NULL AND "seller_id" IS NOT NULL AND "shipping_limit_date" IS NOT NULL AND "freight_value" IS NOT NULL) AS rows_valid,
       count(*) - count(*) FILTER (WHERE "order_id" IS NOT NULL AND "order_item_id" IS NOT NULL AND "seller_id" IS NOT NULL AND "shipping_limit_date" IS NOT NULL AND "freight_value" IS NOT NULL) AS rows_rejected
FROM purchase_lines
UNION ALL
SELECT 'shoppers' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE "customer_id" IS NOT NULL AND "customer_unique_id" IS NOT NULL AND "customer_zip_code_prefix" IS NOT NULL AND "customer_city" IS NOT NULL AND "customer_state" IS NOT NULL) AS rows_valid,
       count(*) - count(*) FILTER (WHERE "customer_id" IS NOT NULL AND "customer_unique_id" IS NOT NULL AND "customer_zip_code_prefix" IS NOT NULL AND "customer_city" IS NOT NULL AND "customer_state" IS NOT NULL) AS rows_rejected
FROM shoppers
UNION ALL
SELECT 'order_reviews' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE "review_id" IS NOT NULL AND "order_id" IS NOT NULL AND "review_creation_date" IS NOT NULL AND "review_answer_timestamp" IS NOT NULL) AS rows_valid,
       count(*) - count(*) FILTER (WHERE "review_id" IS NOT NULL AND "order_id" IS NOT NULL AND "review_creation_date" IS NOT NULL AND "review_answer_timestamp" IS NOT NULL) AS rows_rejected
FROM order_reviews
UNION ALL
SELECT 'order_payments' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE "order_id" IS NOT NULL AND "payment_sequential" IS NOT NULL AND "payment_type" IS NOT NULL AND "payment_installments" IS NOT NULL AND "payment_value" IS NOT NULL) AS rows_valid,
       count(*) - count(*) FILTER (WHERE "order_id" IS NOT NULL AND "payment_sequential" IS NOT NULL AND "payment_type" IS NOT NULL AND "payment_installments" IS NOT NULL AND "payment_value" IS NOT NULL) AS rows_rejected
FROM order_payments
UNION ALL
SELECT 'product_catalog' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE "product_id" IS NOT NULL) AS rows_valid,
       count(*) - count(*) FILTER (WHERE "product_id" IS NOT NULL) AS rows_rejected
FROM product_catalog
UNION ALL
SELECT 'category_names' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE "product_category_name" IS NOT NULL AND "product_category_name_english" IS NOT NULL) AS rows_valid,
       count(*) - count(*) FILTER (WHERE "product_category_name" IS NOT NULL AND "product_category_name_english" IS NOT NULL) AS rows_rejected
FROM category_names
UNION ALL
SELECT 'merchants' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE "seller_id" IS NOT NULL AND "seller_zip_code_prefix" IS NOT NULL AND "seller_city" IS NOT NULL AND "seller_state" IS NOT NULL) AS rows_valid,
       count(*) - count(*) FILTER (WHERE "seller_id" IS NOT NULL AND "seller_zip_code_prefix" IS NOT NULL AND "seller_city" IS NOT NULL AND "seller_state" IS NOT NULL) AS rows_rejected
FROM merchants
UNION ALL
SELECT 'return_requests' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE "return_id" IS NOT NULL AND "order_id" IS NOT NULL AND "order_item_id" IS NOT NULL AND "requested_at" IS NOT NULL AND "return_status" IS NOT NULL AND "ingested_at" IS NOT NULL) AS rows_valid,
       count(*) - count(*) FILTER (WHERE "return_id" IS NOT NULL AND "order_id" IS NOT NULL AND "order_item_id" IS NOT NULL AND "requested_at" IS NOT NULL AND "return_status" IS NOT NULL AND "ingested_at" IS NOT NULL) AS rows_rejected
FROM return_requests
UNION ALL
SELECT 'return_survey' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE "response_id" IS NOT NULL AND "Return_Status" IS NOT NULL AND "Discount_Applied" IS NOT NULL) AS rows_valid,
       count(*) - count(*) FILTER (WHERE "response_id" IS NOT NULL AND "Return_Status" IS NOT NULL AND "Discount_Applied" IS NOT NULL) AS rows_rejected
FROM return_survey
UNION ALL
SELECT 'refund_ledger' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE "txn_id" IS NOT NULL AND "txn_ts" IS NOT NULL) AS rows_valid,
       count(*) - count(*) FILTER (WHERE "txn_id" IS NOT NULL AND "txn_ts" IS NOT NULL) AS rows_rejected
FROM refund_ledger
UNION ALL
SELECT 'shopper_activity' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE "activity_id" IS NOT NULL AND "session_count" IS NOT NULL AND "avg_session_minutes" IS NOT NULL) AS rows_valid,
       count(*) - count(*) FILTER (WHERE "activity_id" IS NOT NULL AND "session_count" IS NOT NULL AND "avg_session_minutes" IS NOT NULL) AS rows_rejected
FROM shopper_activity
