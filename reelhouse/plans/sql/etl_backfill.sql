-- uses: loaded_movies
SELECT r.run_id,
       (SELECT count(*) FROM verdicts WHERE run_id = r.run_id) AS occurrences,
       (SELECT count(*) FROM verdicts WHERE run_id = r.run_id AND verdict = 'duplicate')
           AS duplicates,
       (SELECT count(*) FROM verdicts WHERE run_id = r.run_id AND verdict = 'variant') AS variants,
       count(id) AS movies, coalesce(sum(m.cast_rows), 0)::BIGINT AS cast_rows,
       coalesce(sum(m.crew_rows), 0)::BIGINT AS crew_rows,
       count(*) FILTER (m.cast_rows > 0 AND m.crew_rows > 0) AS with_both,
       count(*) FILTER (m.cast_rows > 0 AND m.crew_rows = 0) AS cast_only,
       count(*) FILTER (m.cast_rows = 0 AND m.crew_rows > 0) AS crew_only,
       count(*) FILTER (m.cast_rows = 0 AND m.crew_rows = 0) AS neither
FROM pull_runs r LEFT JOIN loaded_movies m ON m.run_id = r.run_id
WHERE finished_at IS NOT NULL
GROUP BY r.run_id
