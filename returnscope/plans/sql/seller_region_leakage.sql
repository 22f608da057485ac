-- Refund leakage per seller state with active sellers and the worst seller.
WITH s AS (
    SELECT coalesce(upper(trim(m.seller_state)), 'UNKNOWN') AS seller_state, d.seller_id,
           count(*) AS n, sum(is_returned) AS r, sum(refund_amount) AS refund
    FROM order_details d LEFT JOIN merchants m ON m.seller_id = d.seller_id
    GROUP BY 1, 2)
SELECT seller_state, count(DISTINCT seller_id) AS sellers, sum(n)::BIGINT AS rows,
       sum(r)::BIGINT AS returns, round(sum(refund), 2)::DOUBLE AS total_refund,
       arg_min(seller_id, (-refund, seller_id)) AS worst_seller
FROM s GROUP BY 1
