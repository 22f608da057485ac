-- Monthly leakage after all late requests are processed: the full rebuild.
SELECT * FROM revenue_leakage
