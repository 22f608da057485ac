-- Survey reasons with their count and share of non-null reasons.
SELECT "Return_Reason" AS return_reason, count(*) AS responses,
       ((20000 * count(*)::HUGEINT + (SELECT count("Return_Reason") FROM return_survey))
        // (2 * (SELECT count("Return_Reason") FROM return_survey)::HUGEINT))::DOUBLE / 100
           AS share_pct
FROM return_survey WHERE "Return_Reason" IS NOT NULL GROUP BY 1
