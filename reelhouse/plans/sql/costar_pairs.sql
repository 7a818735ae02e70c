-- uses: usable_credits
WITH acting AS (
    SELECT name, movie_id, count(*) OVER (PARTITION BY name) AS size
    FROM usable_credits WHERE side = 'cast' GROUP BY name, movie_id
)
SELECT a.name AS name_a, b.name AS name_b, count(*) AS movies,
       count(*) / (a.size + b.size - count(*)) AS overlap
FROM acting a JOIN acting b ON a.movie_id = b.movie_id AND a.name < b.name
GROUP BY a.name, b.name, a.size, b.size
HAVING count(*) >= 3
