-- uses: stored_credit_sets
SELECT id, min(id) OVER w AS kept_id, count(*) OVER w AS group_size, cast_entries, crew_entries
FROM stored_credit_sets
WINDOW w AS (PARTITION BY identities)
QUALIFY group_size > 1
