-- Refunds paid out in the ledger as positive amounts.
SELECT txn_id, (-"Refunds")::DECIMAL(12, 2) AS refund FROM refund_ledger WHERE "Refunds" < 0
