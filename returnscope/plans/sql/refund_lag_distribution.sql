-- Days from return request to first payout, per month of request.
WITH lags AS (
  SELECT strftime(r.requested_at, '%Y-%m') AS request_month,
         (epoch_us(p.paid_at) - epoch_us(r.requested_at)) / 86400000000 AS lag
  FROM (SELECT DISTINCT ON (return_id) * FROM return_requests
        WHERE lower(trim(return_status)) = 'approved') r
  LEFT JOIN (SELECT return_id, min(paid_at) AS paid_at FROM refund_payouts GROUP BY return_id) p
    USING (return_id))
SELECT request_month, count(*) AS approved_requests, count(lag) AS paid_requests,
       count(*) - count(lag) AS unpaid_requests,
       quantile_cont(lag, 0.25) AS p25_lag_days, quantile_cont(lag, 0.5) AS median_lag_days,
       quantile_cont(lag, 0.75) AS p75_lag_days, quantile_cont(lag, 0.9) AS p90_lag_days,
       max(lag) AS max_lag_days
FROM lags GROUP BY request_month
