-- Return fields of every line after all late requests are merged: the full rebuild.
SELECT order_id, order_item_id, is_returned, return_reason, days_to_return, refund_amount,
       net_revenue
FROM order_details
