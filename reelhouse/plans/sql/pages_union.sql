-- uses: feed_entries
SELECT run_id, page, pos, id, row_number() OVER (PARTITION BY run_id ORDER BY page, pos) AS feed_no
FROM feed_entries
WHERE is_object
