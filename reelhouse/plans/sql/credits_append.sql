-- uses: delivered_members, all_credits
SELECT side, (SELECT coalesce(max(id), 0) FROM all_credits WHERE side = d.side)
                 + row_number() OVER (PARTITION BY side ORDER BY arrival_id, member_no) AS id,
       movie_id, name, cast_id, character_name, cast_order, department, job
FROM delivered_members d
WHERE movie_id IS NULL OR movie_id IN (SELECT id FROM movies)
