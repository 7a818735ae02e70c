-- uses: feed_entries, members
WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY run_id, kind) AS total
    FROM (
        SELECT run_id, 'movie' AS kind, entry AS object FROM feed_entries
        UNION ALL
        SELECT run_id, side, member FROM members
    )
    WHERE json_type(object) = 'OBJECT'
)
SELECT run_id, kind, field.key AS json_key, count(*) FILTER (field.type <> 'NULL') AS with_value,
       count(*) FILTER (field.type = 'NULL') AS with_null, max(total) - count(*) AS absent
FROM objects, json_each(object) AS field
GROUP BY ALL
