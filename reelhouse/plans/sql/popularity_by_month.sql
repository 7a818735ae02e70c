-- uses: movie_facts
SELECT month(released)::INT AS release_month, count(*) AS movies,
       avg(popularity) AS mean_popularity, max(popularity) AS max_popularity
FROM movie_facts
WHERE released IS NOT NULL
GROUP BY ALL
