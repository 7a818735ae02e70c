-- uses: verdicts
SELECT run_id, page, pos, id, crew_equal FROM verdicts WHERE verdict <> 'base'
