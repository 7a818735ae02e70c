SELECT *, (SELECT count(*) FROM movie_cast WHERE movie_id = m.id) AS cast_rows,
       (SELECT count(*) FROM movie_crew WHERE movie_id = m.id) AS crew_rows
FROM movies m
