-- uses: loaded_movies
FROM loaded_movies
WHERE run_id = (SELECT max(run_id) FROM pull_runs WHERE finished_at IS NOT NULL)
