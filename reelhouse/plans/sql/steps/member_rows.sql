-- uses: members
-- The typed members of the lists that nothing spoils.
SELECT run_id, page, pos, side, member_no, movie_id, cast_id,
       left(coalesce(member ->> 'name', ''), 255) AS name,
       if(side = 'cast', left(coalesce(member ->> 'character', ''), 255), NULL) AS character_name,
       if(side = 'cast' AND NOT json_exists(member, 'order'), 0, cast_order) AS cast_order,
       if(side = 'crew', left(coalesce(member ->> 'department', ''), 100), NULL) AS department,
       if(side = 'crew', left(coalesce(member ->> 'job', ''), 100), NULL) AS job
FROM members
QUALIFY NOT bool_or(bad) OVER (PARTITION BY run_id, page, pos, side)
