-- uses: feed_entries
WITH ranks AS (
    SELECT run_id, id, row_number() OVER (PARTITION BY run_id ORDER BY min((page, pos))) AS place
    FROM feed_entries SEMI JOIN (FROM pull_runs WHERE finished_at IS NOT NULL) USING (run_id)
    WHERE id IS NOT NULL
    GROUP BY run_id, id
), comparisons AS (
    SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS previous_run_id
    FROM (SELECT DISTINCT run_id FROM ranks)
    QUALIFY previous_run_id IS NOT NULL
)
SELECT c.run_id, id, previous_run_id, max(place) FILTER (r.run_id = c.run_id) AS feed_rank,
       max(place) FILTER (r.run_id = previous_run_id) AS previous_rank,
       CASE WHEN previous_rank IS NULL THEN 'entered' WHEN feed_rank IS NULL THEN 'left'
            WHEN feed_rank < previous_rank THEN 'up' WHEN feed_rank > previous_rank THEN 'down'
            ELSE 'same' END AS movement
FROM comparisons c JOIN ranks r ON r.run_id IN (c.run_id, previous_run_id)
GROUP BY c.run_id, id, previous_run_id
