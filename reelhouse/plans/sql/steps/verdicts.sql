-- uses: feed_entries, credit_sets
-- Each occurrence against its base; "turn" is its place in load order.
SELECT *, CASE WHEN (page, pos) = (base_page, base_pos) THEN 'base'
               WHEN cast_equal AND crew_equal THEN 'duplicate' ELSE 'variant' END AS verdict,
       row_number() OVER (PARTITION BY run_id ORDER BY base_page, base_pos, page, pos) AS turn
FROM (
    SELECT run_id, page, pos, e.id, coalesce(c.fetch_ok, false) AS fetch_ok,
           first(page) OVER w AS base_page, first(pos) OVER w AS base_pos,
           first(coalesce(c.fetch_ok, false)) OVER w AS base_fetch_ok,
           coalesce(cast_set, []) = first(coalesce(cast_set, [])) OVER w AS cast_equal,
           coalesce(crew_set, []) = first(coalesce(crew_set, [])) OVER w AS crew_equal
    FROM feed_entries e LEFT JOIN credit_sets c USING (run_id, page, pos)
    WHERE e.id IS NOT NULL
    WINDOW w AS (PARTITION BY run_id, e.id ORDER BY page, pos)
)
