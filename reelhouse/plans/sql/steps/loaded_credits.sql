-- uses: attempts, member_rows
SELECT run_id, page, pos, side,
       row_number() OVER (PARTITION BY run_id, side ORDER BY turn, member_no) AS id,
       a.movie_id, name, cast_id, character_name, cast_order, department, job
FROM attempts a JOIN member_rows USING (run_id, page, pos)
WHERE stored_by_now > 0
