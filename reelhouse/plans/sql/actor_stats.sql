-- uses: usable_credits, movie_facts
SELECT name, count(*) AS movies, count(*) FILTER (leads) AS lead_roles,
       avg(popularity) AS mean_popularity, avg(rating) AS mean_rating
FROM (
    SELECT name, movie_id, bool_or(cast_order = 0) AS leads
    FROM usable_credits WHERE side = 'cast' GROUP BY ALL
) JOIN movie_facts USING (movie_id)
GROUP BY name
