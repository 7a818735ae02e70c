-- uses: all_credits
SELECT 'movie_' || side AS table_name, id, movie_id,
       movie_id IS NULL OR movie_id IN (SELECT id FROM movies) AS accepted
FROM all_credits
