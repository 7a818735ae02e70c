-- uses: attempts, member_rows
SELECT run_id, a.movie_id AS id, a.id AS source_id, title, release_date, popularity, vote_average,
       vote_count, count(*) FILTER (side = 'cast') AS cast_rows,
       count(*) FILTER (side = 'crew') AS crew_rows
FROM attempts a LEFT JOIN member_rows USING (run_id, page, pos)
WHERE verdict = 'variant' AND refusal IS NULL
GROUP BY ALL
