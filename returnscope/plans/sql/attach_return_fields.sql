-- Return outcome, reason, days, refund and net revenue per priced item line.
WITH q AS (
    SELECT order_id, order_item_id,
           regexp_replace(trim(return_reason), ' +', ' ', 'g') AS reason,
           days_to_return, refund_amount
    FROM (SELECT *, row_number() OVER (
              PARTITION BY order_id, order_item_id ORDER BY requested_at, return_id) AS rn
          FROM return_requests WHERE lower(trim(return_status)) = 'approved')
    WHERE rn = 1),
base AS (
    SELECT l.order_id, l.order_item_id, l.price, l.freight_value, q.order_id IS NOT NULL AS has_req,
           q.reason, q.days_to_return, q.refund_amount,
           lower(trim(o.order_status)) IN ('canceled', 'unavailable') OR q.order_id IS NOT NULL
               AS returned
    FROM (SELECT DISTINCT order_id, order_item_id, price, freight_value FROM purchase_lines
          WHERE price IS NOT NULL) l
    JOIN purchases o ON o.order_id = l.order_id
    LEFT JOIN q ON q.order_id = l.order_id AND q.order_item_id = l.order_item_id)
SELECT order_id, order_item_id,
       CASE WHEN returned THEN 1 ELSE 0 END AS is_returned,
       CASE WHEN NOT returned THEN 'Not Returned'
            WHEN has_req THEN coalesce(upper(left(reason, 1)) || lower(substr(reason, 2)), 'Unknown')
            ELSE 'Unknown' END AS return_reason,
       CASE WHEN NOT returned THEN 0.0 WHEN has_req THEN abs(days_to_return) ELSE NULL END
           AS days_to_return,
       (CASE WHEN has_req THEN coalesce(refund_amount, 0) ELSE 0 END)::DECIMAL(12, 2)
           AS refund_amount,
       (price + freight_value
        - CASE WHEN has_req THEN coalesce(refund_amount, 0) ELSE 0 END)::DECIMAL(14, 2)
           AS net_revenue
FROM base
