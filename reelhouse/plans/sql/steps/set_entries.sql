-- uses: members
-- The distinct identities in each list.
SELECT DISTINCT run_id, page, pos, side, cast_id,
       if(side = 'cast' AND cast_id IS NULL, member ->> 'cast_id', NULL) AS odd_cast_id,
       if(side = 'crew', member ->> 'department', NULL) AS department,
       if(side = 'crew', member ->> 'job', NULL) AS job, member ->> 'name' AS name,
       json_array(cast_id, odd_cast_id, department, job, name)::VARCHAR AS identity
FROM members
