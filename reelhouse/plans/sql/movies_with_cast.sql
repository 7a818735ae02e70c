SELECT count(DISTINCT movie_id) AS with_cast FROM movie_cast
