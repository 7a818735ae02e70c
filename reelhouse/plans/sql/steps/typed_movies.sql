-- uses: feed_entries
-- Occurrences with a usable id, with defaults for absent keys.
SELECT run_id, page, pos, id, left(coalesce(title, ''), 255) AS title,
       if(json_exists(entry, 'release_date'), release_date, '') AS release_date,
       if(json_exists(entry, 'popularity'), popularity, 0) AS popularity,
       if(json_exists(entry, 'vote_average'), vote_average, 0) AS vote_average,
       if(json_exists(entry, 'vote_count'), vote_count, 0) AS vote_count, refusal
FROM feed_entries
WHERE id IS NOT NULL
