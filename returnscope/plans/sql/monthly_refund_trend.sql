-- Monthly leakage with the refund change against the previous existing month.
SELECT order_month, total_orders, total_revenue, total_refund, net_revenue,
       return_rate_pct, loss_pct,
       round(total_refund::DECIMAL(22, 2)
             - lag(total_refund::DECIMAL(22, 2)) OVER (ORDER BY order_month), 2)::DOUBLE
           AS refund_change_vs_last_month
FROM revenue_leakage
ORDER BY order_month
