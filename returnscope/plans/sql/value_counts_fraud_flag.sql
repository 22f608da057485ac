-- People per risk tier with their share.
SELECT fraud_flag, count(*) AS customers,
       ((20000 * count(*)::HUGEINT + (SELECT count(*) FROM fraud_analysis))
        // (2 * (SELECT count(*) FROM fraud_analysis)::HUGEINT))::DOUBLE / 100 AS share_pct
FROM fraud_analysis
GROUP BY 1
