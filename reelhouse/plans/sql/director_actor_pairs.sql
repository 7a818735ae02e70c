-- uses: usable_credits, movie_facts
WITH directing AS (
    SELECT name AS director, movie_id, count(*) OVER (PARTITION BY name) AS directed
    FROM usable_credits WHERE job = 'Director' GROUP BY name, movie_id
), acting AS (
    SELECT DISTINCT name AS actor, movie_id FROM usable_credits WHERE side = 'cast'
)
SELECT director, actor, count(*) AS movies, count(*) / directed AS director_share,
       avg(rating) AS mean_rating
FROM directing JOIN acting USING (movie_id) JOIN movie_facts USING (movie_id)
WHERE director <> actor
GROUP BY director, actor, directed
HAVING count(*) >= 2
