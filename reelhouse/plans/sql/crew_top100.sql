FROM movie_crew ORDER BY id LIMIT 100
