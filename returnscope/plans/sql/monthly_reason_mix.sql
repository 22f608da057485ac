-- Returned rows per purchase month and reason with their share of the month.
WITH r AS (SELECT strftime(order_date, '%Y-%m') AS order_month, return_reason, refund_amount
           FROM order_details WHERE is_returned = 1 AND order_date IS NOT NULL),
m AS (SELECT order_month, count(*) AS n, sum(refund_amount) AS refund FROM r GROUP BY 1)
SELECT r.order_month, return_reason, count(*) AS returns,
       ((20000 * count(*)::HUGEINT + any_value(m.n)) // (2 * any_value(m.n)::HUGEINT))::DOUBLE
           / 100 AS share_of_returns_pct,
       round(sum(r.refund_amount), 2)::DOUBLE AS total_refund,
       CASE WHEN any_value(m.refund) = 0 THEN NULL ELSE
       ((20000 * (sum(r.refund_amount) * 100)::HUGEINT + (any_value(m.refund) * 100)::HUGEINT)
        // (2 * (any_value(m.refund) * 100)::HUGEINT))::DOUBLE / 100 END AS share_of_refund_pct
FROM r JOIN m ON m.order_month = r.order_month
GROUP BY 1, 2
