-- uses: typed_movies
SELECT * EXCLUDE (refusal) FROM typed_movies WHERE refusal IS NULL
