FROM movies ORDER BY release_date NULLS FIRST, id LIMIT 100
