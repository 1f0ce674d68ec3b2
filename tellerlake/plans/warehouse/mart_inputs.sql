-- The facts that marts are built from: the merged one after each run, and the full build.
-- uses: merged_facts, fact_transactions
SELECT 'merged' AS build, * FROM merged_facts
UNION ALL SELECT 'full', 3, * FROM fact_transactions
