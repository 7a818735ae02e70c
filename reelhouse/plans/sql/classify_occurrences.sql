-- uses: verdicts
SELECT run_id, page, pos, id, fetch_ok, cast_equal, crew_equal, verdict FROM verdicts
