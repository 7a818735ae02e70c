-- uses: feed_entries
SELECT run_id, page, pos, page * 4194304 + pos AS seq, id, title
FROM feed_entries
WHERE is_object
