-- uses: verdicts
SELECT run_id, page, pos, id, cast_equal FROM verdicts WHERE verdict <> 'base'
