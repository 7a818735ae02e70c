-- uses: feed_entries
SELECT run_id, page, pos, id, refusal AS reason FROM feed_entries WHERE refusal IS NOT NULL
