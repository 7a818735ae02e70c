-- uses: new_ids
SELECT run_id, page, pos, id, new_id FROM new_ids WHERE reserved
