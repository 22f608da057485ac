-- One payment type per order with its number of parts and total paid.
WITH rows AS (SELECT DISTINCT order_id, payment_sequential, payment_type,
                              payment_installments, payment_value FROM order_payments)
SELECT order_id,
       min(payment_type) FILTER (WHERE payment_sequential = first_seq) AS payment_type,
       count(DISTINCT payment_sequential) AS payment_parts,
       sum(payment_value)::DECIMAL(22, 2) AS total_paid
FROM (SELECT *, min(payment_sequential) OVER (PARTITION BY order_id) AS first_seq FROM rows)
GROUP BY order_id
