-- uses: credit_sets
SELECT run_id, id, min(page) AS base_page, first(pos ORDER BY page, pos) AS base_pos,
       count(*) FILTER (like_base) - 1 AS duplicates, count(*) FILTER (NOT like_base) AS variants
FROM (
    SELECT *, (cast_set, crew_set) = first((cast_set, crew_set)) OVER w AS like_base
    FROM credit_sets
    WHERE id IS NOT NULL
    WINDOW w AS (PARTITION BY run_id, id ORDER BY page, pos)
)
GROUP BY run_id, id
