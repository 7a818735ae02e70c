SELECT 'movies' AS table_name, count(*) AS row_count, count(DISTINCT id) AS movie_ids FROM movies
UNION ALL SELECT 'movie_cast', 0, 0
UNION ALL SELECT 'movie_crew', 0, 0
