-- uses: feed_entries, credit_sets
WITH good AS (
    SELECT run_id, page, pos, e.id, len(cast_list) AS cast_size, len(crew_list) AS crew_size,
           [cast_set, crew_set] AS sets
    FROM feed_entries e
    JOIN credit_documents USING (run_id, page, pos) JOIN credit_sets USING (run_id, page, pos)
    WHERE fetch_ok
), taken AS (
    SELECT e.run_id, e.page, e.pos, e.id,
           CASE WHEN d.id IS NULL THEN 'unrepaired'
                WHEN (d.run_id, d.page, d.pos) = (e.run_id, e.page, e.pos) THEN 'kept'
                ELSE 'repaired' END AS action,
           d.run_id AS donor_run_id, d.page AS donor_page, d.pos AS donor_pos,
           coalesce(cast_size, 0) AS cast_size, coalesce(crew_size, 0) AS crew_size,
           coalesce(sets, [[], []]) AS sets
    FROM feed_entries e LEFT JOIN good d ON d.id = e.id AND d.run_id <= e.run_id
    WHERE e.id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY e.run_id, e.page, e.pos ORDER BY action, d.run_id DESC, d.page, d.pos
    )
)
SELECT * EXCLUDE (sets),
       CASE WHEN row_number() OVER w = 1 THEN 'base'
            WHEN sets = first(sets) OVER w THEN 'duplicate' ELSE 'variant' END AS verdict
FROM taken
WINDOW w AS (PARTITION BY run_id, id ORDER BY page, pos)
