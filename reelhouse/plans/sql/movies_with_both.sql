-- uses: counted_movies
SELECT count(*) AS with_both FROM counted_movies WHERE cast_rows > 0 AND crew_rows > 0
