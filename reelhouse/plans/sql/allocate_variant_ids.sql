-- uses: new_ids
SELECT run_id, page, pos, id, new_id,
       EXISTS (FROM verdicts v WHERE v.run_id = n.run_id AND v.id = n.new_id) AS takes_real_id
FROM new_ids n
WHERE NOT reserved
