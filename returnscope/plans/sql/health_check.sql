-- One-row business health summary over the fact.
SELECT count(*) AS total_orders,
       round(sum(total_revenue), 2)::DOUBLE AS total_revenue,
       round(sum(refund_amount), 2)::DOUBLE AS total_refund_loss,
       round(sum(net_revenue), 2)::DOUBLE AS net_revenue,
       ((20000 * sum(is_returned)::HUGEINT + count(*)) // (2 * count(*)))::DOUBLE / 100
           AS return_rate_pct,
       CASE WHEN sum(total_revenue) = 0 THEN NULL ELSE
       ((20000 * (sum(refund_amount) * 100)::HUGEINT + (sum(total_revenue) * 100)::HUGEINT)
        // (2 * (sum(total_revenue) * 100)::HUGEINT))::DOUBLE / 100 END AS loss_pct
FROM order_details
