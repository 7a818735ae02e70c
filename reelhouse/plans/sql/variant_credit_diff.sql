-- uses: verdicts
SELECT run_id, page, pos, id, side, min(change) AS change, cast_id, department, job, name
FROM (
    SELECT v.page, v.pos, id, 'added' AS change, e.* EXCLUDE (page, pos)
    FROM verdicts v JOIN set_entries e USING (run_id, page, pos)
    WHERE verdict = 'variant'
    UNION ALL
    SELECT v.page, v.pos, id, 'removed', e.* EXCLUDE (page, pos)
    FROM verdicts v
    JOIN set_entries e ON (e.run_id, e.page, e.pos) = (v.run_id, base_page, base_pos)
    WHERE verdict = 'variant'
)
GROUP BY run_id, page, pos, id, side, identity, cast_id, department, job, name
HAVING count(*) = 1
