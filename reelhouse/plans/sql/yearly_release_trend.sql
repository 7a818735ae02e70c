-- uses: movie_facts
SELECT y::INT AS release_year, count(movie_id) AS movies,
       count(movie_id) - lag(count(movie_id)) OVER (ORDER BY y) AS movies_change,
       (SELECT count(*) FROM movie_facts WHERE year(released) <= y) AS movies_to_date,
       median(popularity) AS median_popularity,
       (SELECT avg(popularity) FROM movie_facts WHERE year(released) BETWEEN y - 4 AND y)
           AS mean_popularity_5y
FROM (SELECT unnest(range(min(year(released)), max(year(released)) + 1)) AS y FROM movie_facts)
LEFT JOIN movie_facts ON year(released) = y
GROUP BY y
