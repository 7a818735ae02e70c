-- uses: attempts
SELECT run_id, decision, max(run_id) FILTER (decision = 'published') OVER w AS served_run_id,
       coalesce(arg_max(movies, run_id) FILTER (decision = 'published') OVER w, 0) AS served_movies
FROM (
    SELECT run_id, count(*) FILTER (outcome = 'inserted') AS movies,
           CASE WHEN finished_at IS NULL THEN 'unfinished'
                WHEN movies = 0 THEN 'empty' ELSE 'published' END AS decision
    FROM pull_runs LEFT JOIN attempts USING (run_id)
    GROUP BY run_id, finished_at
)
WINDOW w AS (ORDER BY run_id)
