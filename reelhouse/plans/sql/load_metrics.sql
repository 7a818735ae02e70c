-- uses: loaded_credits
SELECT run_id, page, pos, movie_id, outcome, count(*) FILTER (side = 'cast') AS cast_saved,
       count(*) FILTER (side = 'crew') AS crew_saved
FROM attempts LEFT JOIN loaded_credits USING (run_id, page, pos, movie_id)
GROUP BY ALL
