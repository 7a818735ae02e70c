-- uses: feed_entries, credit_documents
SELECT run_id, page, pos, e.id,
       CASE WHEN c.fetched_at IS NULL THEN 'missing'
            WHEN doc IS NULL THEN 'failed' ELSE 'ok' END AS fetch_state,
       coalesce(len(cast_list), 0) AS cast_size, coalesce(len(crew_list), 0) AS crew_size
FROM feed_entries e LEFT JOIN credit_documents c USING (run_id, page, pos)
WHERE e.id IS NOT NULL
