SELECT count(DISTINCT movie_id) AS with_crew FROM movie_crew
