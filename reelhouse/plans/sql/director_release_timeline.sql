-- uses: directed_movies
SELECT name, movie_id, released, row_number() OVER w AS release_no,
       (released - lag(released) OVER w)::INT AS gap_days,
       dense_rank() OVER (PARTITION BY name, streak ORDER BY year(released))::INT AS streak_years,
       avg(rating) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_mean_rating
FROM (
    SELECT *,
           year(released) - dense_rank() OVER (PARTITION BY name ORDER BY year(released)) AS streak
    FROM directed_movies
)
WINDOW w AS (PARTITION BY name ORDER BY released, movie_id)
