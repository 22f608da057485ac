-- Returns and refund loss per price band (first matching band wins).
SELECT CASE WHEN price < 50 THEN '1. Under R$50'
            WHEN price < 100 THEN '2. R$50-100'
            WHEN price < 200 THEN '3. R$100-200'
            WHEN price < 500 THEN '4. R$200-500'
            ELSE '5. Above R$500' END AS price_range,
       count(*) AS total_orders,
       sum(is_returned)::BIGINT AS total_returns,
       ((20000 * sum(is_returned)::HUGEINT + count(*)) // (2 * count(*)))::DOUBLE / 100
           AS return_rate_pct,
       round(sum(refund_amount), 2)::DOUBLE AS total_refund_loss
FROM order_details
GROUP BY 1
ORDER BY 1
