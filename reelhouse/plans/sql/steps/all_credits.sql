SELECT 'cast' AS side, id, movie_id, name, cast_id, character_name, cast_order FROM movie_cast
UNION ALL BY NAME
SELECT 'crew' AS side, * FROM movie_crew
