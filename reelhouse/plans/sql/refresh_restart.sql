-- uses: latest_movies
WITH sizes(is_new, table_name, row_count, movie_ids) AS (
    SELECT false, 'movies', count(*), count(DISTINCT id) FROM movies
    UNION ALL SELECT false, 'movie_cast', count(*), count(DISTINCT movie_id) FROM movie_cast
    UNION ALL SELECT false, 'movie_crew', count(*), count(DISTINCT movie_id) FROM movie_crew
    UNION ALL SELECT true, 'movies', count(*), count(*) FROM latest_movies
    UNION ALL SELECT true, 'movie_cast', sum(cast_rows), count(nullif(cast_rows, 0))
              FROM latest_movies
    UNION ALL SELECT true, 'movie_crew', sum(crew_rows), count(nullif(crew_rows, 0))
              FROM latest_movies
), stages AS (
    SELECT stage,
           stage <> 'stopped' AND EXISTS (FROM pull_runs WHERE finished_at IS NOT NULL) AS is_new
    FROM (VALUES ('stopped'), ('restarted'), ('repeated')) AS drill(stage)
)
SELECT stage, table_name, coalesce(row_count, 0)::BIGINT AS row_count, movie_ids
FROM stages JOIN sizes USING (is_new)
