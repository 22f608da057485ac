-- Return rate and refund loss per payment method.
SELECT payment_method, count(*) AS rows, sum(is_returned)::BIGINT AS returns,
       ((20000 * sum(is_returned)::HUGEINT + count(*)) // (2 * count(*)))::DOUBLE / 100
           AS return_rate_pct,
       round(sum(refund_amount), 2)::DOUBLE AS total_refund,
       ((2 * (sum(total_revenue) * 100)::HUGEINT + count(total_revenue))
        // (2 * count(total_revenue)))::DOUBLE / 100 AS avg_order_value
FROM order_details GROUP BY 1
