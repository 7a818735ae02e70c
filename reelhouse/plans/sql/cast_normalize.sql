-- uses: member_rows
SELECT * EXCLUDE (side, department, job) FROM member_rows WHERE side = 'cast'
