-- uses: sightings
SELECT * REPLACE (left(coalesce(title, ''), 255) AS title)
FROM sightings
WHERE coalesce(length(release_date), 0) <= 50
