-- uses: counted_movies
SELECT *, with_cast - with_both AS cast_only, with_crew - with_both AS crew_only,
       total - with_cast - with_crew + with_both AS neither
FROM (
    SELECT count(*) AS total, (SELECT count(DISTINCT movie_id) FROM movie_cast) AS with_cast,
           (SELECT count(DISTINCT movie_id) FROM movie_crew) AS with_crew,
           count(*) FILTER (cast_rows > 0 AND crew_rows > 0) AS with_both
    FROM counted_movies
)
