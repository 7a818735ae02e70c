-- uses: all_credits
SELECT movie_id AS id, list(identity ORDER BY identity) AS identities,
       count(*) FILTER (side = 'cast') AS cast_entries,
       count(*) FILTER (side = 'crew') AS crew_entries
FROM (
    SELECT DISTINCT movie_id, side,
           json_array(side, cast_id, department, job, name)::VARCHAR AS identity
    FROM all_credits
    WHERE movie_id IN (SELECT id FROM movies)
)
GROUP BY movie_id
