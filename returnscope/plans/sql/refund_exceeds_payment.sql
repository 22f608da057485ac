-- Approved refunds above the amount charged for the line, or without a priced line.
WITH r AS (SELECT DISTINCT return_id, order_id, order_item_id, refund_amount, return_status
           FROM return_requests),
l AS (SELECT DISTINCT order_id, order_item_id, price, freight_value FROM purchase_lines)
SELECT r.return_id, r.order_id, r.order_item_id, r.refund_amount,
       (l.price + l.freight_value)::DECIMAL(13, 2) AS charged
FROM r
LEFT JOIN l ON l.order_id = r.order_id AND l.order_item_id = r.order_item_id
WHERE lower(trim(r.return_status)) = 'approved' AND r.refund_amount IS NOT NULL
  AND (l.order_id IS NULL OR l.price IS NULL OR r.refund_amount > l.price + l.freight_value)
