-- uses: usable_credits, movie_facts
WITH departments AS (
    SELECT name, department AS main_department
    FROM usable_credits
    WHERE trim(department, ' ') <> ''
    GROUP BY name, department
    QUALIFY row_number() OVER (
        PARTITION BY name ORDER BY count(DISTINCT movie_id) DESC, department) = 1
)
SELECT name, count(DISTINCT movie_id) AS movies,
       count(DISTINCT movie_id) FILTER (side = 'cast') AS acted,
       count(DISTINCT movie_id) FILTER (side = 'crew') AS crewed,
       count(DISTINCT movie_id) FILTER (job = 'Director') AS directed,
       acted + directed - count(DISTINCT movie_id) FILTER (side = 'cast' OR job = 'Director')
           AS self_directed,
       main_department, min(year(released))::INT AS first_year,
       max(year(released))::INT AS last_year
FROM usable_credits JOIN movie_facts USING (movie_id) LEFT JOIN departments USING (name)
GROUP BY name, main_department
