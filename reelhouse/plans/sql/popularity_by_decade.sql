-- uses: movie_facts
SELECT (year(released) // 10 * 10)::INT AS decade, count(*) AS movies,
       avg(popularity) AS mean_popularity, max(popularity) AS max_popularity
FROM movie_facts
WHERE released IS NOT NULL
GROUP BY ALL
