-- uses: counted_movies
FROM counted_movies
