-- uses: delivered_members, all_credits
WITH newest AS (
    FROM delivered_members WHERE movie_id IN (SELECT id FROM movies)
    QUALIFY rank() OVER (PARTITION BY side, movie_id ORDER BY seen_at DESC, arrival_id DESC) = 1
)
SELECT side, movie_id, arrival_id, name, cast_id, character_name, cast_order, department, job
FROM newest
UNION ALL
SELECT side, movie_id, NULL, name, cast_id, character_name, cast_order, department, job
FROM all_credits ANTI JOIN newest USING (side, movie_id)
