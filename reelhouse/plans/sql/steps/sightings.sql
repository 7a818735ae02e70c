SELECT DISTINCT * FROM incoming_movies WHERE id IS NOT NULL
