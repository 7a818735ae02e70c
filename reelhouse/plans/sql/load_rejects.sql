-- uses: attempts, members, failed_requests
FROM (
    SELECT run_id, source AS item, page, pos, id, cause AS reason, NULL::BIGINT AS members
    FROM failed_requests
    UNION ALL
    SELECT run_id, 'movie', page, pos, id, refusal, NULL FROM feed_entries WHERE id IS NULL
    UNION ALL
    SELECT run_id, 'movie', page, pos, id, coalesce(refusal, outcome), NULL
    FROM attempts
    WHERE outcome <> 'inserted'
    UNION ALL
    SELECT run_id, side, page, pos, id, if(bool_or(bad), 'bad_member', 'no_movie'), count(*)
    FROM attempts JOIN members USING (run_id, page, pos)
    GROUP BY run_id, side, page, pos, id, stored_by_now
    HAVING bool_or(bad) OR stored_by_now = 0
)
WHERE run_id = (SELECT max(run_id) FROM pull_runs WHERE finished_at IS NOT NULL)
