-- uses: typed_movies
FROM typed_movies
QUALIFY row_number() OVER (PARTITION BY run_id, id ORDER BY page, pos) = 1
