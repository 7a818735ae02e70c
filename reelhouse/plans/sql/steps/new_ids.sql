-- uses: verdicts
-- Variants served one at a time, once with all real ids reserved and once without.
WITH RECURSIVE queue AS (
    SELECT v.run_id, v.page, v.pos, v.id, reserved, v.id + 1000000 AS wanted,
           row_number() OVER (PARTITION BY v.run_id, reserved ORDER BY v.turn) AS step,
           (SELECT list(b.id) FROM verdicts b
            WHERE b.run_id = v.run_id AND b.verdict = 'base' AND b.id >= v.id + 1000000
              AND (reserved OR b.turn < v.turn)) AS real_ids
    FROM (SELECT *, unnest([true, false]) AS reserved FROM verdicts WHERE verdict = 'variant') v
), served(run_id, reserved, step, given) AS (
    SELECT DISTINCT run_id, reserved, 0::BIGINT, []::BIGINT[] FROM queue
    UNION ALL
    SELECT q.run_id, q.reserved, q.step, list_append(s.given, q.wanted + len(list_filter(
               list_sort(list_distinct(
                   list_filter(list_concat(s.given, q.real_ids), lambda used: used >= q.wanted))),
               lambda used, place: used = q.wanted + place - 1)))
    FROM served s
    JOIN queue q ON (q.run_id, q.reserved, q.step) = (s.run_id, s.reserved, s.step + 1)
)
SELECT run_id, page, pos, id, reserved, given[-1] AS new_id
FROM queue JOIN served USING (run_id, reserved, step)
