-- uses: sightings
SELECT id, min(seen_at) AS first_seen, max(seen_at) AS last_seen, count(*) AS sightings,
       max(popularity) FILTER (popularity >= 0) AS peak_popularity
FROM (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY id ORDER BY seen_at) AS spell
    FROM (
        SELECT *, seen_at - INTERVAL 48 HOURS > lag(seen_at) OVER w AS after_gap
        FROM sightings
        WINDOW w AS (PARTITION BY id ORDER BY seen_at)
    )
)
GROUP BY id, spell
