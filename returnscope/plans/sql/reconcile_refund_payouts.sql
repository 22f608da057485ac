-- Return requests whose money paid differs from the refund granted.
WITH asked AS (SELECT DISTINCT * FROM return_requests),
paid AS (SELECT return_id, count(DISTINCT payout_id) AS payouts, sum(paid_amount) AS paid
         FROM (SELECT DISTINCT * FROM refund_payouts) WHERE paid_at IS NOT NULL GROUP BY return_id),
sides AS (
  SELECT coalesce(a.return_id, p.return_id) AS return_id, a.order_id, a.order_item_id,
         a.return_id IS NULL AS unknown, lower(trim(a.return_status)) = 'approved' AS approved,
         CASE WHEN lower(trim(a.return_status)) = 'approved' THEN coalesce(a.refund_amount, 0) ELSE 0 END AS granted,
         coalesce(p.payouts, 0) AS payouts, coalesce(p.paid, 0) AS paid
  FROM asked a FULL JOIN paid p ON a.return_id = p.return_id)
SELECT return_id, order_id, order_item_id,
       CASE WHEN unknown THEN 'unknown request' WHEN NOT approved THEN 'not approved'
            WHEN payouts = 0 THEN 'unpaid' WHEN paid < granted THEN 'underpaid' ELSE 'overpaid' END AS issue,
       granted, payouts, paid, paid - granted AS difference
FROM sides WHERE paid <> granted
