-- uses: feed_entries, credit_documents
SELECT run_id, page, pos, e.id, doc IS NOT NULL AS fetch_ok,
       epoch_us(c.fetched_at) - epoch_us(e.fetched_at) AS wait_micros
FROM feed_entries e JOIN credit_documents c USING (run_id, page, pos)
WHERE e.id IS NOT NULL
