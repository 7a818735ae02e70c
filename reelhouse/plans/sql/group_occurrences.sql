-- uses: feed_entries
SELECT run_id, id, row_number() OVER (PARTITION BY run_id ORDER BY min((page, pos))) AS group_no,
       count(*) AS occurrences, min(page) AS first_page, first(pos ORDER BY page, pos) AS first_pos,
       max(page) AS last_page, last(pos ORDER BY page, pos) AS last_pos,
       first(title ORDER BY page, pos) AS base_title
FROM feed_entries
WHERE id IS NOT NULL
GROUP BY run_id, id
