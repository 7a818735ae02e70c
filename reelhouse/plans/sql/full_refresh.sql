-- uses: latest_movies, counted_movies
WITH refreshed AS (
    SELECT * EXCLUDE (run_id) FROM latest_movies
    UNION ALL
    FROM counted_movies WHERE NOT EXISTS (FROM pull_runs WHERE finished_at IS NOT NULL)
)
SELECT coalesce(b.id, a.id) AS id,
       CASE WHEN a.id IS NULL THEN 'removed' WHEN b.id IS NULL THEN 'added'
            WHEN (a.title, a.release_date, a.popularity, a.vote_average, a.vote_count)
                 IS DISTINCT FROM
                 (b.title, b.release_date, b.popularity, b.vote_average, b.vote_count)
            THEN 'changed' ELSE 'same' END AS change,
       (SELECT count(*) FROM movie_cast WHERE movie_id = coalesce(b.id, a.id)) AS cast_before,
       coalesce(a.cast_rows, 0) AS cast_after,
       (SELECT count(*) FROM movie_crew WHERE movie_id = coalesce(b.id, a.id)) AS crew_before,
       coalesce(a.crew_rows, 0) AS crew_after
FROM movies b FULL JOIN refreshed a ON a.id = b.id
