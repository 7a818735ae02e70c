-- uses: feed_entries
SELECT run_id, page, pos, e.id, status, if(c.fetched_at IS NULL, 'no answer', error) AS error,
       length(body) AS body_chars
FROM feed_entries e LEFT JOIN (SELECT DISTINCT * FROM credit_responses) c USING (run_id, page, pos)
WHERE e.id IS NOT NULL
