-- Null count per column of every raw feed, columns with nulls only.
SELECT table_name, column_name, nulls, rows,
       ((20000 * nulls::HUGEINT + rows) // (2 * rows::HUGEINT))::DOUBLE / 100 AS null_pct
FROM (
SELECT 'purchases' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE "order_id" IS NULL) AS nulls, count(*) AS rows FROM purchases
UNION ALL
SELECT 'purchases' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE "customer_id" IS NULL) AS nulls, count(*) AS rows FROM purchases
UNION ALL
SELECT 'purchases' AS table_name, 'order_status' AS column_name, count(*) FILTER (WHERE "order_status" IS NULL) AS nulls, count(*) AS rows FROM purchases
UNION ALL
SELECT 'purchases' AS table_name, 'order_purchase_timestamp' AS column_name, count(*) FILTER (WHERE "order_purchase_timestamp" IS NULL) AS nulls, count(*) AS rows FROM purchases
UNION ALL
SELECT 'purchases' AS table_name, 'order_approved_at' AS column_name, count(*) FILTER (WHERE "order_approved_at" IS NULL) AS nulls, count(*) AS rows FROM purchases
UNION ALL
SELECT 'purchases' AS table_name, 'order_delivered_carrier_date' AS column_name, count(*) FILTER (WHERE "order_delivered_carrier_date" IS NULL) AS nulls, count(*) AS rows FROM purchases
UNION ALL
SELECT 'purchases' AS table_name, 'order_delivered_customer_date' AS column_name, count(*) FILTER (WHERE "order_delivered_customer_date" IS NULL) AS nulls, count(*) AS rows FROM purchases
UNION ALL
SELECT 'purchases' AS table_name, 'order_estimated_delivery_date' AS column_name, count(*) FILTER (WHERE "order_estimated_delivery_date" IS NULL) AS nulls, count(*) AS rows FROM purchases
UNION ALL
SELECT 'purchase_lines' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE "order_id" IS NULL) AS nulls, count(*) AS rows FROM purchase_lines
UNION ALL
SELECT 'purchase_lines' AS table_name, 'order_item_id' AS column_name, count(*) FILTER (WHERE "order_item_id" IS NULL) AS nulls, count(*) AS rows FROM purchase_lines
UNION ALL
SELECT 'purchase_lines' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE "product_id" IS NULL) AS nulls, count(*) AS rows FROM purchase_lines
UNION ALL
SELECT 'purchase_lines' AS table_name, 'seller_id' AS column_name, count(*) FILTER (WHERE "seller_id" IS NULL) AS nulls, count(*) AS rows FROM purchase_lines
UNION ALL
SELECT 'purchase_lines' AS table_name, 'shipping_limit_date' AS column_name, count(*) FILTER (WHERE "shipping_limit_date" IS NULL) AS nulls, count(*) AS rows FROM purchase_lines
UNION ALL
SELECT 'purchase_lines' AS table_name, 'price' AS column_name, count(*) FILTER (WHERE "price" IS NULL) AS nulls, count(*) AS rows FROM purchase_lines
UNION ALL
SELECT 'purchase_lines' AS table_name, 'freight_value' AS column_name, count(*) FILTER (WHERE "freight_value" IS NULL) AS nulls, count(*) AS rows FROM purchase_lines
UNION ALL
SELECT 'shoppers' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE "customer_id" IS NULL) AS nulls, count(*) AS rows FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'customer_unique_id' AS column_name, count(*) FILTER (WHERE "customer_unique_id" IS NULL) AS nulls, count(*) AS rows FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'customer_zip_code_prefix' AS column_name, count(*) FILTER (WHERE "customer_zip_code_prefix" IS NULL) AS nulls, count(*) AS rows FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'customer_city' AS column_name, count(*) FILTER (WHERE "customer_city" IS NULL) AS nulls, count(*) AS rows FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'customer_state' AS column_name, count(*) FILTER (WHERE "customer_state" IS NULL) AS nulls, count(*) AS rows FROM shoppers
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_id' AS column_name, count(*) FILTER (WHERE "review_id" IS NULL) AS nulls, count(*) AS rows FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE "order_id" IS NULL) AS nulls, count(*) AS rows FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_score' AS column_name, count(*) FILTER (WHERE "review_score" IS NULL) AS nulls, count(*) AS rows FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_title' AS column_name, count(*) FILTER (WHERE "review_comment_title" IS NULL) AS nulls, count(*) AS rows FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_message' AS column_name, count(*) FILTER (WHERE "review_comment_message" IS NULL) AS nulls, count(*) AS rows FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_creation_date' AS column_name, count(*) FILTER (WHERE "review_creation_date" IS NULL) AS nulls, count(*) AS rows FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_answer_timestamp' AS column_name, count(*) FILTER (WHERE "review_answer_timestamp" IS NULL) AS nulls, count(*) AS rows FROM order_reviews
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE "order_id" IS NULL) AS nulls, count(*) AS rows FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_sequential' AS column_name, count(*) FILTER (WHERE "payment_sequential" IS NULL) AS nulls, count(*) AS rows FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_type' AS column_name, count(*) FILTER (WHERE "payment_type" IS NULL) AS nulls, count(*) AS rows FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name, count(*) FILTER (WHERE "payment_installments" IS NULL) AS nulls, count(*) AS rows FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, count(*) FILTER (WHERE "payment_value" IS NULL) AS nulls, count(*) AS rows FROM order_payments
UNION ALL
SELECT 'product_catalog' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE "product_id" IS NULL) AS nulls, count(*) AS rows FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'product_category_name' AS column_name, count(*) FILTER (WHERE "product_category_name" IS NULL) AS nulls, count(*) AS rows FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'product_name_length' AS column_name, count(*) FILTER (WHERE "product_name_length" IS NULL) AS nulls, count(*) AS rows FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'product_description_length' AS column_name, count(*) FILTER (WHERE "product_description_length" IS NULL) AS nulls, count(*) AS rows FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'product_photos_qty' AS column_name, count(*) FILTER (WHERE "product_photos_qty" IS NULL) AS nulls, count(*) AS rows FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'product_weight_g' AS column_name, count(*) FILTER (WHERE "product_weight_g" IS NULL) AS nulls, count(*) AS rows FROM product_catalog
UNION ALL
SELECT 'category_names' AS table_name, 'product_category_name' AS column_name, count(*) FILTER (WHERE "product_category_name" IS NULL) AS nulls, count(*) AS rows FROM category_names
UNION ALL
SELECT 'category_names' AS table_name, 'product_category_name_english' AS column_name, count(*) FILTER (WHERE "product_category_name_english" IS NULL) AS nulls, count(*) AS rows FROM category_names
UNION ALL
SELECT 'merchants' AS table_name, 'seller_id' AS column_name, count(*) FILTER (WHERE "seller_id" IS NULL) AS nulls, count(*) AS rows FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'seller_zip_code_prefix' AS column_name, count(*) FILTER (WHERE "seller_zip_code_prefix" IS NULL) AS nulls, count(*) AS rows FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'seller_city' AS column_name, count(*) FILTER (WHERE "seller_city" IS NULL) AS nulls, count(*) AS rows FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'seller_state' AS column_name, count(*) FILTER (WHERE "seller_state" IS NULL) AS nulls, count(*) AS rows FROM merchants
UNION ALL
SELECT 'return_requests' AS table_name, 'return_id' AS column_name, count(*) FILTER (WHERE "return_id" IS NULL) AS nulls, count(*) AS rows FROM return_requests
UNION ALL
SELECT 'return_requests' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE "order_id" IS NULL) AS nulls, count(*) AS rows FROM return_requests
UNION ALL
SELECT 'return_requests' AS table_name, 'order_item_id' AS column_name, count(*) FILTER (WHERE "order_item_id" IS NULL) AS nulls, count(*) AS rows FROM return_requests
UNION ALL
SELECT 'return_requests' AS table_name, 'requested_at' AS column_name, count(*) FILTER (WHERE "requested_at" IS NULL) AS nulls, count(*) AS rows FROM return_requests
UNION ALL
SELECT 'return_requests' AS table_name, 'return_reason' AS column_name, count(*) FILTER (WHERE "return_reason" IS NULL) AS nulls, count(*) AS rows FROM return_requests
UNION ALL
SELECT 'return_requests' AS table_name, 'return_status' AS column_name, count(*) FILTER (WHERE "return_status" IS NULL) AS nulls, count(*) AS rows FROM return_requests
UNION ALL
SELECT 'return_requests' AS table_name, 'days_to_return' AS column_name, count(*) FILTER (WHERE "days_to_return" IS NULL) AS nulls, count(*) AS rows FROM return_requests
UNION ALL
SELECT 'return_requests' AS table_name, 'refund_amount' AS column_name, count(*) FILTER (WHERE "refund_amount" IS NULL) AS nulls, count(*) AS rows FROM return_requests
UNION ALL
SELECT 'return_requests' AS table_name, 'ingested_at' AS column_name, count(*) FILTER (WHERE "ingested_at" IS NULL) AS nulls, count(*) AS rows FROM return_requests
UNION ALL
SELECT 'return_survey' AS table_name, 'response_id' AS column_name, count(*) FILTER (WHERE "response_id" IS NULL) AS nulls, count(*) AS rows FROM return_survey
UNION ALL
SELECT 'return_survey' AS table_name, 'Return_Reason' AS column_name, count(*) FILTER (WHERE "Return_Reason" IS NULL) AS nulls, count(*) AS rows FROM return_survey
UNION ALL
SELECT 'return_survey' AS table_name, 'Return_Status' AS column_name, count(*) FILTER (WHERE "Return_Status" IS NULL) AS nulls, count(*) AS rows FROM return_survey
UNION ALL
SELECT 'return_survey' AS table_name, 'User_Age' AS column_name, count(*) FILTER (WHERE "User_Age" IS NULL) AS nulls, count(*) AS rows FROM return_survey
UNION ALL
SELECT 'return_survey' AS table_name, 'User_Gender' AS column_name, count(*) FILTER (WHERE "User_Gender" IS NULL) AS nulls, count(*) AS rows FROM return_survey
UNION ALL
SELECT 'return_survey' AS table_name, 'Discount_Applied' AS column_name, count(*) FILTER (WHERE "Discount_Applied" IS NULL) AS nulls, count(*) AS rows FROM return_survey
UNION ALL
SELECT 'return_survey' AS table_name, 'Days_to_Return' AS column_name, count(*) FILTER (WHERE "Days_to_Return" IS NULL) AS nulls, count(*) AS rows FROM return_survey
UNION ALL
SELECT 'refund_ledger' AS table_name, 'txn_id' AS column_name, count(*) FILTER (WHERE "txn_id" IS NULL) AS nulls, count(*) AS rows FROM refund_ledger
UNION ALL
SELECT 'refund_ledger' AS table_name, 'txn_ts' AS column_name, count(*) FILTER (WHERE "txn_ts" IS NULL) AS nulls, count(*) AS rows FROM refund_ledger
UNION ALL
SELECT 'refund_ledger' AS table_name, 'Refunds' AS column_name, count(*) FILTER (WHERE "Refunds" IS NULL) AS nulls, count(*) AS rows FROM refund_ledger
UNION ALL
SELECT 'shopper_activity' AS table_name, 'activity_id' AS column_name, count(*) FILTER (WHERE "activity_id" IS NULL) AS nulls, count(*) AS rows FROM shopper_activity
UNION ALL
SELECT 'shopper_activity' AS table_name, 'session_count' AS column_name, count(*) FILTER (WHERE "session_count" IS NULL) AS nulls, count(*) AS rows FROM shopper_activity
UNION ALL
SELECT 'shopper_activity' AS table_name, 'avg_session_minutes' AS column_name, count(*) FILTER (WHERE "avg_session_minutes" IS NULL) AS nulls, count(*) AS rows FROM shopper_activity
UNION ALL
SELECT 'shopper_activity' AS table_name, 'Churn' AS column_name, count(*) FILTER (WHERE "Churn" IS NULL) AS nulls, count(*) AS rows FROM shopper_activity
)
WHERE nulls > 0
