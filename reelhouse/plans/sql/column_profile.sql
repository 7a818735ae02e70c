WITH cells AS (
    SELECT 'movies' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM movies)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'movie_cast', * FROM (SELECT COLUMNS(*)::VARCHAR FROM movie_cast)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'movie_crew', * FROM (SELECT COLUMNS(*)::VARCHAR FROM movie_crew)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), value_counts AS (
    SELECT *, count(*) AS n FROM cells GROUP BY ALL
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       count(value) AS distinct_count, coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
       if(data_type = 'VARCHAR', coalesce(sum(n) FILTER (trim(value, ' ') = ''), 0), NULL)::BIGINT
           AS blank_count,
       if(data_type = 'VARCHAR', max(length(value)), NULL) AS max_chars
FROM information_schema.columns LEFT JOIN value_counts USING (table_name, column_name)
WHERE table_name IN ('movies', 'movie_cast', 'movie_crew')
GROUP BY table_name, column_name, data_type
