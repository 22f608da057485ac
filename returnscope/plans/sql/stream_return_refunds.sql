-- Approved requests and refunds per request month, each return_id once.
SELECT strftime(requested_at, '%Y-%m') AS request_month, count(*) AS approved_requests,
       sum(coalesce(refund_amount, 0))::DECIMAL(22, 2) AS refund_total
FROM (SELECT DISTINCT return_id, requested_at, refund_amount FROM return_requests
      WHERE lower(trim(return_status)) = 'approved')
GROUP BY 1
