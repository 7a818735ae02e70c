-- uses: loaded_credits
SELECT movie_id AS id, run_id, title, release_date, popularity, vote_average, vote_count,
       count(*) FILTER (side = 'cast') AS cast_rows, count(*) FILTER (side = 'crew') AS crew_rows
FROM attempts LEFT JOIN loaded_credits USING (run_id, movie_id)
WHERE outcome = 'inserted'
GROUP BY ALL
