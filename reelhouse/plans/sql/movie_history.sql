-- uses: sightings
WITH moments AS (
    FROM sightings QUALIFY arrival_id = max(arrival_id) OVER (PARTITION BY id, seen_at)
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seen_at)
            - row_number() OVER (PARTITION BY id, title, release_date ORDER BY seen_at) AS island
    FROM moments
)
SELECT id, row_number() OVER w AS version, title, release_date, min(seen_at) AS valid_from,
       lead(min(seen_at)) OVER w AS valid_to, count(*) AS sightings
FROM islands
GROUP BY id, title, release_date, island
WINDOW w AS (PARTITION BY id ORDER BY min(seen_at))
