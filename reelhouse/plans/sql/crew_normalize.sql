-- uses: member_rows
SELECT run_id, page, pos, member_no, movie_id, department, job, name
FROM member_rows
WHERE side = 'crew'
