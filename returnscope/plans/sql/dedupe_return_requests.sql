-- Distinct requests with the item's request count and its earliest request flagged.
WITH r AS (SELECT DISTINCT * FROM return_requests)
SELECT return_id, order_id, order_item_id, requested_at, return_reason, return_status,
       days_to_return, refund_amount, ingested_at,
       count(*) OVER (PARTITION BY order_id, order_item_id) AS requests_for_item,
       row_number() OVER (PARTITION BY order_id, order_item_id
                          ORDER BY requested_at, return_id) = 1 AS is_first
FROM r
