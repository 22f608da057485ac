-- Return reasons per seller with more than 50 rows: count, refund, share of
-- the seller's returns, and the seller's rows and return rate.
WITH s AS (
    SELECT seller_id, count(*) AS seller_rows, sum(is_returned)::BIGINT AS seller_returns
    FROM order_details GROUP BY 1 HAVING count(*) > 50)
SELECT d.seller_id, d.return_reason, count(*) AS returns,
       round(sum(d.refund_amount), 2)::DOUBLE AS total_refund,
       ((20000 * count(*)::HUGEINT + any_value(s.seller_returns))
        // (2 * any_value(s.seller_returns)::HUGEINT))::DOUBLE / 100
           AS share_of_seller_returns_pct,
       any_value(s.seller_rows) AS seller_rows,
       ((20000 * any_value(s.seller_returns)::HUGEINT + any_value(s.seller_rows))
        // (2 * any_value(s.seller_rows)::HUGEINT))::DOUBLE / 100 AS seller_return_rate_pct
FROM order_details d JOIN s ON s.seller_id IS NOT DISTINCT FROM d.seller_id
WHERE d.is_returned = 1
GROUP BY 1, 2
ORDER BY 1, 3 DESC, 2
