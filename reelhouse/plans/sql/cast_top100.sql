FROM movie_cast ORDER BY id LIMIT 100
