-- uses: counted_movies, movie_facts
SELECT coalesce(d, 'all') AS decade, coalesce(m, 'all') AS release_month,
       coalesce(c, 'all') AS coverage, count(*) AS movies, sum(votes)::BIGINT AS total_votes,
       avg(popularity) AS mean_popularity, avg(rating) AS mean_rating
FROM (
    SELECT f.*, coalesce((year(released) // 10 * 10)::VARCHAR, 'unknown') AS d,
           coalesce(month(released)::VARCHAR, 'unknown') AS m,
           if(cast_rows > 0, if(crew_rows > 0, 'both', 'cast_only'),
              if(crew_rows > 0, 'crew_only', 'neither')) AS c
    FROM counted_movies JOIN movie_facts f ON movie_id = id
)
GROUP BY CUBE (d, m, c)
HAVING count(*) > 0
