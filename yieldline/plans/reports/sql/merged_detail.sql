-- with: merge_new_results
-- The detail view after the raw rows were merged into the stored tests.
WITH test_results AS (SELECT * EXCLUDE (origin) FROM merge_new_results)
{{result_detail}}