-- uses: members
SELECT run_id, page, pos, side, movie_id, count(*) AS members,
       count(*) FILTER (bad) AS bad_members, min(member_no) FILTER (bad) AS first_bad
FROM members
GROUP BY ALL
HAVING bool_or(bad)
