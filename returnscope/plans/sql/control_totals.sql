-- Exact decimal control totals of the fact.
SELECT count(*) AS rows,
       sum(is_returned)::BIGINT AS returns,
       sum(total_revenue)::DECIMAL(22, 2) AS total_revenue,
       sum(refund_amount)::DECIMAL(22, 2) AS total_refund,
       sum(net_revenue)::DECIMAL(22, 2) AS net_revenue,
       ((20000 * sum(is_returned)::HUGEINT + count(*)) // (2 * count(*)))::DOUBLE / 100
           AS return_rate_pct
FROM order_details
