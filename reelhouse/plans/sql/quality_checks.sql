-- uses: movie_facts
WITH counts AS (
    SELECT 'movies' AS table_name,
           count(*) FILTER (coalesce(trim(m.title, ' '), '') = '') AS blank_title,
           count(*) FILTER (coalesce(trim(release_date, ' '), '') = '') AS blank_date,
           count(*) FILTER (trim(release_date, ' ') <> '' AND released IS NULL) AS bad_date,
           count(*) FILTER (f.popularity IS NULL OR votes IS NULL OR coalesce(vote_average, -1) < 0)
               AS bad_measure,
           count(*) FILTER (vote_average > 10) AS rating_above_10,
           count(*) - count(DISTINCT (m.title, release_date)) AS repeated_title_date
    FROM movies m JOIN movie_facts f ON movie_id = id
    UNION ALL BY NAME
    SELECT 'movie_cast' AS table_name,
           count(*) FILTER (coalesce(trim(name, ' '), '') = '') AS blank_name,
           count(*) - count(DISTINCT (movie_id, cast_id, name, character_name, cast_order))
               AS repeated_credit,
           count(movie_id) - count(m.id) AS orphan_credit
    FROM movie_cast LEFT JOIN movies m ON m.id = movie_id
    UNION ALL BY NAME
    SELECT 'movie_crew' AS table_name,
           count(*) FILTER (coalesce(trim(name, ' '), '') = '') AS blank_name,
           count(*) - count(DISTINCT (movie_id, department, job, name)) AS repeated_credit,
           count(movie_id) - count(m.id) AS orphan_credit
    FROM movie_crew LEFT JOIN movies m ON m.id = movie_id
)
UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name)) INTO NAME rule VALUE violations
