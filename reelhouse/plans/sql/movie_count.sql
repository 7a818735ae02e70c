SELECT count(*) AS total FROM movies
