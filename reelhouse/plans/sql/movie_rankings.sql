-- uses: counted_movies
SELECT id, row_number() OVER (ORDER BY vote_average DESC, vote_count DESC, id)::INT AS place,
       title, vote_average, vote_count, cast_rows, crew_rows
FROM counted_movies
WHERE vote_count >= 50 AND vote_average BETWEEN 0 AND 10
QUALIFY place <= 100
