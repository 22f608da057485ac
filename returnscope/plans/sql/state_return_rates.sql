-- Return rate and refund share by shopper state and purchase year.
SELECT coalesce(upper(trim(s.customer_state)), 'UNKNOWN') AS customer_state,
       year(d.order_date)::INTEGER AS order_year, count(*) AS rows,
       sum(is_returned)::BIGINT AS returns,
       ((20000 * sum(is_returned)::HUGEINT + count(*)) // (2 * count(*)))::DOUBLE / 100
           AS return_rate_pct,
       CASE WHEN sum(total_revenue) = 0 THEN NULL ELSE
       ((20000 * (sum(refund_amount) * 100)::HUGEINT + (sum(total_revenue) * 100)::HUGEINT)
        // (2 * (sum(total_revenue) * 100)::HUGEINT))::DOUBLE / 100 END AS refund_share_pct
FROM order_details d
JOIN purchases p ON p.order_id = d.order_id
LEFT JOIN shoppers s ON s.customer_id = p.customer_id
WHERE d.order_date IS NOT NULL
GROUP BY 1, 2
