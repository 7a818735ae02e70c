-- uses: credit_sets
SELECT id, run_id, previous_run_id,
       len(cast_set) - len(list_intersect(cast_set, old_cast)) AS cast_added,
       len(old_cast) - len(list_intersect(cast_set, old_cast)) AS cast_removed,
       len(crew_set) - len(list_intersect(crew_set, old_crew)) AS crew_added,
       len(old_crew) - len(list_intersect(crew_set, old_crew)) AS crew_removed
FROM (
    SELECT *, lag(run_id) OVER w AS previous_run_id, lag(cast_set) OVER w AS old_cast,
           lag(crew_set) OVER w AS old_crew
    FROM (
        FROM credit_sets WHERE id IS NOT NULL AND complete
        QUALIFY row_number() OVER (PARTITION BY id, run_id ORDER BY page, pos) = 1
    )
    WINDOW w AS (PARTITION BY id ORDER BY run_id)
)
WHERE cast_set <> old_cast OR crew_set <> old_crew
