-- uses: verdicts
SELECT run_id, count(*) FILTER (verdict = 'base') AS bases,
       count(*) FILTER (verdict = 'duplicate') AS duplicates, count(cause) AS variants,
       count(*) FILTER (cause = 'fetch') AS from_failed_fetch,
       count(*) FILTER (cause = 'cast') AS cast_changed,
       count(*) FILTER (cause = 'crew') AS crew_changed,
       count(*) FILTER (cause = 'both') AS both_changed
FROM (SELECT DISTINCT run_id FROM page_responses) LEFT JOIN (
    SELECT *, CASE WHEN verdict <> 'variant' THEN NULL
                   WHEN NOT fetch_ok OR NOT base_fetch_ok THEN 'fetch'
                   WHEN crew_equal THEN 'cast' WHEN cast_equal THEN 'crew' ELSE 'both' END AS cause
    FROM verdicts
) USING (run_id)
GROUP BY run_id
