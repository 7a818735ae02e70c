-- uses: attempts, member_rows
SELECT coalesce(new_id, a.id) AS id, a.id AS source_id, title, release_date, popularity,
       vote_average, vote_count, count(*) FILTER (side = 'cast') AS cast_rows,
       count(*) FILTER (side = 'crew') AS crew_rows
FROM attempts a
LEFT JOIN (SELECT run_id, page, pos, new_id FROM new_ids WHERE reserved) USING (run_id, page, pos)
LEFT JOIN member_rows USING (run_id, page, pos)
WHERE refusal IS NULL AND run_id = (SELECT max(run_id) FROM pull_runs WHERE finished_at IS NOT NULL)
GROUP BY ALL
